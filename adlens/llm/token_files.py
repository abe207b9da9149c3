"""Token ids as Arrow files of equal-length sequences.

The ids of all documents, each followed by an end id, are laid end to end in
order of the documents' keys and cut into sequences of one length. Every task
writes one Arrow file: fixed-size-list columns ``token_ids`` and ``mask`` (false
where the last sequence is filled up), and ``documents``, the keys of the
documents that begin in a sequence and where. Equal-length rows without
compression let a reader map a file into memory and take any sequence without
copying or parsing (``open_sequences``).

Files carry a name of their own for each attempt and only those that a finished
task reports are read, so repeated tasks do no harm. The folder may be on any
file system that Arrow knows by its address.

Defined cases: a null or empty text is a document of just its end id; a null key
comes first; an empty table gives an empty result.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.bpe import SharedBpe, chunks
from adlens.session import work_path

#: Sequences in a record batch.
BATCH_ROWS = 256


def file_system(address: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and path for a folder or file address, with or without a scheme."""
    if address.startswith("file:"):
        address = "/" + address.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(address) if "://" in address else (fs.LocalFileSystem(), address)


def open_sequences(address: str) -> pa.RecordBatchFileReader:
    """A written file for random access: mapped into memory if it is local."""
    system, path = file_system(address)
    source = pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path)
    return pa.ipc.open_file(source)


class SequenceWriter:
    """Writes documents' ids to one file, a batch of sequences at a time."""

    def __init__(self, address: str, width: int, key_type: pa.DataType, id_type: pa.DataType):
        self.width, self.ids = width, np.dtype(id_type.to_pandas_dtype())
        self.schema = pa.schema([
            ("token_ids", pa.list_(id_type, width)), ("mask", pa.list_(pa.bool_(), width)),
            ("documents", pa.list_(pa.struct([("key", key_type), ("at", pa.int32())])))])
        system, path = file_system(address)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.stream = system.open_output_stream(path)
        self.writer = pa.ipc.new_file(self.stream, self.schema)
        self.parts: list[np.ndarray] = []
        self.keys, self.begins, self.waiting = [], [], 0

    def add(self, key, ids: np.ndarray) -> None:
        self.keys.append(key)
        self.begins.append(self.waiting)
        self.parts.append(ids.astype(self.ids))
        self.waiting += len(ids)
        if self.waiting >= BATCH_ROWS * self.width:
            self.flush(self.waiting // self.width)

    def flush(self, rows: int) -> None:
        ids, size = np.concatenate(self.parts), rows * self.width
        mask = np.arange(size) < len(ids)
        full = np.zeros(size, self.ids)
        full[:min(size, len(ids))] = ids[:size]
        begins = np.array(self.begins)
        n = int(np.searchsorted(begins, size))
        starts = pa.StructArray.from_arrays(
            [pa.array(self.keys[:n], self.schema.field("documents").type.value_type.field(0).type),
             pa.array((begins[:n] % self.width).astype(np.int32))], ["key", "at"])
        offsets = np.searchsorted(begins[:n], np.arange(rows + 1) * self.width).astype(np.int32)
        for at in range(0, rows, BATCH_ROWS):
            part = slice(at * self.width, min(rows, at + BATCH_ROWS) * self.width)
            lists = pa.ListArray.from_arrays(pa.array(offsets[at:at + BATCH_ROWS + 1]), starts)
            self.writer.write_batch(pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(full[part]), self.width),
                 pa.FixedSizeListArray.from_arrays(pa.array(mask[part]), self.width), lists], schema=self.schema))
        self.keys, self.begins = self.keys[n:], (begins[n:] - size).tolist()
        self.parts, self.waiting = [ids[size:]], max(0, len(ids) - size)

    def close(self) -> None:
        if self.waiting:
            self.flush(-(-self.waiting // self.width))
        self.writer.close()
        self.stream.close()


def write_sequences(docs: DataFrame, bpe: SharedBpe, folder: str, width: int = 2048, end_id: int = 0,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write all documents to ``folder`` and return its files: part (their order), file, documents, tokens."""
    key_type = pa.int64() if docs.schema[key].dataType.simpleString() == "bigint" else pa.string()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer, documents, tokens = TaskContext.get().partitionId(), None, 0, 0
        file = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            for rows in chunks(batch.column(1)):
                one = bpe.get()
                id_type = pa.uint16() if len(one.pieces) <= 1 << 16 else pa.uint32()
                writer = writer or SequenceWriter(file, width, key_type, id_type)
                keys, texts = (batch.column(i)[rows].to_pylist() for i in (0, 1))
                for doc, ids in zip(keys, one.encode_whole([t or "" for t in texts]), strict=True):
                    ids = np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id))
                    writer.add(doc, ids)
                    documents, tokens = documents + 1, tokens + len(ids)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [file],
                                              "documents": [documents], "tokens": [tokens]})

    ordered = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    listing = work_path(docs.sparkSession, "token_files")
    ordered.mapInArrow(run, "part int, file string, documents long, tokens long").write.parquet(listing)
    return docs.sparkSession.read.parquet(listing)


def stored_documents(address: str) -> Iterator[tuple[object, int, int, int]]:
    """Of each document in a file: key, ids before it, its number of ids, checksum of its ids (little-endian 32-bit)."""
    reader, key, start, size, crc, before = open_sequences(address), None, -1, 0, 0, 0
    for i in range(reader.num_record_batches):
        batch = reader.get_batch(i)
        mask = batch.column("mask").flatten().to_numpy(zero_copy_only=False)
        ids = batch.column("token_ids").flatten().to_numpy()[mask].astype("<u4")
        lists = batch.column("documents")
        width = batch.column("token_ids").type.list_size
        rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        begins = lists.flatten()
        places = (rows * width + begins.field("at").to_numpy()).tolist()
        ends = [*places[1:], len(ids)][:len(places)]  # a long document may fill whole batches
        head = ids[:places[0] if places else len(ids)]
        size, crc = size + len(head), zlib.crc32(head.tobytes(), crc)
        for doc, a, b in zip(begins.field("key").to_pylist(), places, ends, strict=True):
            if start >= 0:
                yield key, start, size, crc
            key, start, size, crc = doc, before + a, b - a, zlib.crc32(ids[a:b].tobytes())
        before += len(ids)
    if start >= 0:
        yield key, start, size, crc


def read_documents(files: DataFrame, key_type: str = "bigint") -> DataFrame:
    """Per document of the listed files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    spark = files.sparkSession
    # One row per file, so this running total stays small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    based = files.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, base in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows = list(stored_documents(file))
                for at in range(0, len(rows), 50_000):
                    keys, starts, sizes, sums = zip(*rows[at:at + 50_000], strict=True)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(keys), "start": pa.array(np.array(starts) + base),
                        "n_tokens": pa.array(sizes, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())})

    spread = based.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(run, f"doc_id {key_type}, start long, n_tokens long, ids_crc32 long")
