"""Join of documents whose sets of word n-grams are similar (Jaccard), with the groups they form.

1. Texts with the same words are collapsed to one representative, so any number
   of exact copies costs one row.
2. Each representative gets MinHash values, grouped into bands. Their number is
   chosen so that a pair just at the threshold shares a band with the wanted
   recall (``band_plan``). Representatives are shuffled on their band hashes.
3. Only bands that at least two texts share are looked at, and of bands that the
   same texts share, one. Their texts' full n-gram sets are compared in cells of
   bounded size: a band shared by very many texts is split into blocks and each
   pair of blocks is a cell of its own.
4. A cell returns a row for each text, never its pairs: how many others it links
   with, and the least text it is connected with there. Connected components
   over these give the groups.

Words are separated by white space and compared in lower case.

Defined cases: null and empty texts count as copies of each other; a text shorter
than n words has one gram of all its words; repeated rows are copies;
rows without a key are left out.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.bpe import chunks
from adlens.llm.classes import classify, least_connected, stored
from adlens.llm.hashing import gram_hashes, limit_batches, mix, word_hashes

#: Texts of one band that are compared in one piece of work.
BLOCK = 512
#: n-grams laid out at a time while the texts of a cell are compared.
GRAM_COLUMNS = 4096
#: Size of the bitmap that tells which texts are compared, as a power of two.
MARK_BITS = 24


def band_plan(threshold: float, recall: float = 0.9999, hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band: the strictest bands that still reach ``recall`` at the threshold."""
    for rows in range(16, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))
        if bands * rows <= hashes:
            return bands, rows
    return hashes, 1


def band_hashes(grams: np.ndarray, begins: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """For each text the hash of each band of its MinHash values; texts without grams get their own."""
    rng = np.random.default_rng(5)
    factors = rng.integers(0, 1 << 31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, bands * rows, np.uint32)
    filled = np.flatnonzero(np.diff(begins))
    out = np.zeros((len(begins) - 1, bands), np.int64)
    if len(filled):
        short, at = (grams >> np.uint64(32)).astype(np.uint32), begins[filled]
        with np.errstate(over="ignore"):
            for band in range(bands):
                key = np.full(len(filled), band + 1, np.uint64)
                for i in range(band * rows, (band + 1) * rows):
                    least = np.minimum.reduceat((short ^ shifts[i]) * factors[i], at)
                    key = (key ^ least) * np.uint64(0x9E3779B97F4A7C15)
                    key ^= key >> np.uint64(29)
                out[filled, band] = key.view(np.int64)
    return out


def signatures(docs: DataFrame, n: int, bands: int, rows: int, key: str, text: str) -> DataFrame:
    """Per document its id, a digest of its words and its band hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(1)):
                words, first = word_hashes([(t or "").lower() for t in batch.column(1)[part].to_pylist()])
                found = band_hashes(*gram_hashes(words, first, n), bands, rows)
                digests = [hashlib.blake2b(words[a:b].tobytes(), digest_size=16).digest()
                           for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part], pa.array(digests, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * bands),
                                              pa.array(found.ravel()))], ["id", "digest", "bands"])

    return docs.select(key, text).mapInArrow(run, "id long, digest binary, bands array<long>")


def marks(ids: np.ndarray) -> np.ndarray:
    """The place of each id in a fixed-size bitmap."""
    return mix(ids.astype(np.uint64)) >> np.uint64(64 - MARK_BITS)


def marked(ids: DataFrame) -> np.ndarray:
    """A bitmap of ``2 ** MARK_BITS`` places, set for all ids (and, by chance, for few others)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(1 << MARK_BITS, bool)
        for batch in batches:
            held[marks(batch.column(0).to_numpy())] = True
        words = np.packbits(held, bitorder="little").view("<i8")
        at = np.flatnonzero(words)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(words[at])], ["word", "bits"])

    words = np.zeros(1 << (MARK_BITS - 6), "<i8")
    for row in ids.mapInArrow(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).collect():
        words[row["word"]] = row["bits"]
    return words


def gram_sets(docs: DataFrame, wanted: np.ndarray, n: int, key: str, text: str) -> DataFrame:
    """Per document whose id is marked: its id and its sorted distinct n-gram hashes as bytes.

    The bitmap keeps the texts where they are: only n-grams of texts that are compared get shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.unpackbits(shared.value.view(np.uint8), bitorder="little").view(bool)
        for batch in batches:
            batch = batch.filter(pa.array(held[marks(batch.column(0).to_numpy())]))
            for part in chunks(batch.column(1)):
                grams, begins = gram_hashes(*word_hashes([(t or "").lower() for t in batch.column(1)[part].to_pylist()]), n)
                sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(begins[:-1], begins[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], pa.array(sets, pa.binary())], ["id", "grams"])

    return docs.select(key, text).mapInArrow(run, "id long, grams binary")


def shared_grams(sets: list[np.ndarray]) -> np.ndarray:
    """For every two of the sets the number of n-grams they share."""
    sizes = [len(s) for s in sets]
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[column] > 1
    row, column = row[common], (np.cumsum(times > 1) - 1)[column[common]]
    out = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = int(column[-1]) + 1 if len(column) else 0
    for begin in range(0, width, GRAM_COLUMNS):
        a, b = np.searchsorted(column, [begin, begin + GRAM_COLUMNS])
        present = np.zeros((len(sets), min(GRAM_COLUMNS, width - begin)), np.float32)
        present[row[a:b], column[a:b] - begin] = 1
        out += present @ present.T
    return out


def compare_cell(band: int, crossing: bool, ids: np.ndarray, side: np.ndarray, copies: np.ndarray,
                 bands: np.ndarray, sets: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Of each text in a cell: how many documents it links with here, and the least text it is connected with."""
    sizes = np.array([len(s) for s in sets], np.float32)
    shared = shared_grams(sets)
    linked = shared >= np.float32(threshold) * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
    np.fill_diagonal(linked, False)
    if crossing:
        linked &= side[:, None] != side[None, :]
    a, b = np.nonzero(linked)
    # Exact, and only in the least band that the two texts share, so that no pair counts twice.
    both = shared[a, b].astype(np.int64)
    keep = both >= threshold * (sizes[a].astype(np.int64) + sizes[b].astype(np.int64) - both) - 1e-9
    a, b = a[keep], b[keep]
    counted = np.zeros(len(a), bool)
    for at in range(0, len(a), 1 << 16):
        x, y = bands[a[at:at + (1 << 16)]], bands[b[at:at + (1 << 16)]]
        counted[at:at + (1 << 16)] = np.where(x == y, x, np.iinfo(np.int64).max).min(1) == band
    linked = np.zeros(linked.shape, bool)
    linked[a[counted], b[counted]] = True
    return linked @ copies, least_connected(linked, ids)


def cells(rows: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each cell; the rows of a cell come one after another."""
    def result(held: list[tuple]) -> pa.RecordBatch | None:
        band, i, j = held[0][:3]
        if len(held) < 2:
            return None
        ids, side, copies = (np.array([r[k] for r in held], np.int64) for k in (3, 4, 5))
        links, least = compare_cell(band, i != j, ids, side, copies, np.array([r[6] for r in held], np.int64),
                                    [np.frombuffer(r[7], np.uint64) for r in held], threshold)
        some = links > 0
        return pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, links, least)], ["id", "links", "least"])

    held: list[tuple] = []
    for batch in rows:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held and held[0][:3] != row[:3]:
                if (out := result(held)) and out.num_rows:
                    yield out
                held = []
            held.append(row)
    if held and (out := result(held)) and out.num_rows:
        yield out


def ngram_join(docs: DataFrame, threshold: float = 0.8, n: int = 5, key: str = "doc_id",
               text: str = "text") -> DataFrame:
    """Per document (row): its key, n_links (other documents of at least the threshold's Jaccard similarity),
    class_id (least key reachable by links, its own included) and kept (whether it is that one)."""
    limit_batches(docs.sparkSession)
    docs = docs.where(F.col(key).isNotNull())
    bands, rows = band_plan(threshold)
    signed = stored(signatures(docs, n, bands, rows, key, text), "signatures")
    texts = stored(signed.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                                                F.first("bands").alias("bands")), "distinct_texts")
    members = texts.select("id", F.explode("bands").alias("band")).where("band != 0")
    # Bands shared by the same texts are told by the xor of two hashes of their ids.
    shared = (members.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"),
                                          F.bit_xor(F.hash("id", F.lit(1))).alias("y")).where("n > 1")
              .groupBy("n", "x", "y").agg(F.min("band").alias("band")))
    used = stored(members.join(shared.select("band", "n"), "band"), "shared_bands")
    sets = gram_sets(docs, marked(used.select("id")), n, key, text).join(used.select("id").distinct(), "id", "left_semi")
    facts = stored(sets.dropDuplicates(["id"]).join(texts.drop("digest"), "id"), "compared_texts")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = (used.withColumn("side", F.pmod(F.xxhash64("id"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .select("band", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "id", "side"))
    compared = (placed.join(facts, "id").select("band", "i", "j", "id", "side", "copies", "bands", "grams")
                .repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")
                .mapInArrow(lambda batches: cells(batches, threshold), "id long, links long, least long"))
    links = stored(compared, "links")
    return classify(signed, texts, links).withColumnRenamed("id", key)
