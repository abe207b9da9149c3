"""Fill-in-the-middle training texts, and the way back.

A text is cut at two places into prefix, middle and suffix, and the middle moves to
the end, behind what surrounds it, so that a model learns to fill gaps. The cuts and
the form of each text follow from a hash of its key, so every run and every machine
makes the same ones.

The pieces change places inside one buffer: sentinels are inserted at the cuts, and
two neighbouring blocks are exchanged by three reversals. The same rotation, applied
to the result, gives the text back byte for byte.

- ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
- ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
- ``plain``: the text as it is

Defined cases: a null or empty text is plain and empty; a text that holds a sentinel
is plain, as it could not be restored; rows with one key get the same draws, and a
null key counts as an empty one; texts of any length are cut whole, between characters.
A column that already has the name of the result is replaced.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from adlens.llm.bpe import chunks
from adlens.llm.hashing import limit_batches

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
RESULT = StructType([StructField("n", LongType()), StructField("form", StringType()),
                     StructField("prefix_chars", LongType()), StructField("middle_chars", LongType()),
                     StructField("output", StringType())])


def rotate(buffer: bytearray, begin: int, middle: int, end: int) -> None:
    """Exchange the neighbouring blocks [begin, middle) and [middle, end) in place by three reversals."""
    for a, b in ((begin, middle), (middle, end), (begin, end)):
        buffer[a:b] = buffer[a:b][::-1]


def transform(text: bytes, first: int, second: int, form: str) -> bytes:
    """``text``, cut at two places, in the form psm or spm."""
    buffer = bytearray(text)
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):  # from the back, so that places stay valid
        buffer[at:at] = sentinel
    suffix = second + len(PREFIX) + len(MIDDLE)
    rotate(buffer, first + len(PREFIX) if form == "psm" else 0, suffix, len(buffer))
    return bytes(buffer)


def restore_text(output: bytes, form: str) -> bytes:
    """The text that ``transform`` was given."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    if form == "psm":
        rotate(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE), len(buffer))
    else:
        rotate(buffer, 0, buffer.index(PREFIX), len(buffer))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(sentinel)
        del buffer[at:at + len(sentinel)]
    return bytes(buffer)


def draws(key: object, seed: int) -> tuple[int, ...]:
    """Four numbers below 2 ** 32 that depend on nothing but the key and the seed."""
    return struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()[:16])


def arrange(key: object, text: str, seed: int, moved: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """Characters, form, characters of prefix and middle, and result for one text."""
    n, raw, (a, b, c, d) = len(text), text.encode(), draws(key, seed)
    if not text or c % 100 >= moved or any(s in raw for s in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    first, second = sorted((a % (n + 1), b % (n + 1)))
    form = "spm" if d % 100 < suffix_first else "psm"
    at = [first, second] if len(raw) == n else [len(text[:first].encode()), len(text[:second].encode())]
    return n, form, first, second - first, transform(raw, *at, form).decode()


def _with_column(rows: DataFrame, name: str, kind: DataType, texts: Callable[[pa.RecordBatch], pa.Array],
                 make: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """``rows`` with a column that ``make`` computes from whole rows, a run of ``texts`` of bounded size at a time."""
    passed = [f for f in rows.schema.fields if f.name != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(texts(batch)):
                piece = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([*piece.columns, make(piece)], [*(f.name for f in passed), name])

    return rows.select([f"`{f.name}`" for f in passed]).mapInArrow(run, StructType([*passed, StructField(name, kind)]))


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", result: str = "infilling", seed: int = 1,
                   moved: int = 90, suffix_first: int = 20) -> DataFrame:
    """``docs`` with a struct ``result``: n, form, prefix_chars, middle_chars and output.

    ``moved`` percent of the texts are rearranged, and of those ``suffix_first`` percent take the form spm.
    """
    limit_batches(docs.sparkSession)
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def make(rows: pa.RecordBatch) -> pa.Array:
        made = [arrange(k, t or "", seed, moved, suffix_first)
                for k, t in zip(rows.column(key).to_pylist(), rows.column(text).to_pylist(), strict=True)]
        columns = [pa.array(c, kind) for c, kind in zip(zip(*made, strict=True), kinds, strict=True)]
        return pa.StructArray.from_arrays(columns, RESULT.names)

    return _with_column(docs, result, RESULT, lambda rows: rows.column(text), make)


def restore(rows: DataFrame, result: str = "infilling", text: str = "restored") -> DataFrame:
    """``rows`` with the exact text behind each output, which is found from the output and its form alone."""
    def make(piece: pa.RecordBatch) -> pa.Array:
        forms, outputs = (piece.column(result).field(name).to_pylist() for name in ("form", "output"))
        return pa.array([restore_text(o.encode(), f).decode() for f, o in zip(forms, outputs, strict=True)], pa.string())

    return _with_column(rows, text, StringType(), lambda batch: batch.column(result).field("output"), make)
