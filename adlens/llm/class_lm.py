"""Class-based bigram language model, fitted and applied with Spark.

Words are white-space-separated and their letters A-Z lower-cased; every text ends
in an end token. The probability of a token is that of its class after the class
before it, times that of the token within its class.

- Tasks turn whole texts into 63-bit word keys with array operations; the lowest bits of a
  key tell the word's shape (last mark and first accented letter). Two of a million different
  words share a key with a chance of less than one in 100,000.
- Every training word is assigned to a class by exchange: it moves to the class under
  which the training text is likeliest, given the classes of its neighbours. Frequent
  words start from a spread by frequency and move in turns, half of them at a time, until
  few still do; a turn reads their neighbour counts where they are stored. All other words
  then move from a starting class by their shape.
- Counts and classes of at most ``Sizes.shared`` frequent words are broadcast, so what
  comes to Spark's driver does not grow with the corpus. Those of all other words are
  a table, joined to the few tokens that need them.

Defined cases: a null or empty text is just the end token; a word never seen in
training has the probability of the one unseen word of its shape, and shapes are as
likely as words seen once have them; repeated rows count each time and get equal scores.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.bpe import chunks
from adlens.llm.classes import stored
from adlens.llm.hashing import limit_batches, mix

#: Key of the end token; added to every count; weight of the class frequencies in transitions.
END, ADDED, PRIOR = 0, 0.1, 10.0
#: Tokens that a task holds before it passes their counts on, and likewise pairs of neighbours, which take more memory.
COUNTED, PAIRED = 1_000_000, 1_000_000
#: Bytes that Spark hands a task at a time; it holds as much outside its heap for every task.
BATCH = 4 << 20
#: Shapes of words, which are the lowest bits of a key.
SHAPES = 32
#: Units so frequent that their neighbour counts are merged in two steps, and parts of the first step.
HOT, PARTS = 1024, 64
#: Leading bits of a key by which frequent words are looked up.
LOOKUP_BITS = 20
#: Longer words are hashed one by one.
LONG_WORD = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_MARK = np.array([0 if b > 127 or chr(b).isalnum() else 1 if b in b".!?" else 2 if b in b",;:" else 3 for b in range(256)])


@dataclass(frozen=True)
class Sizes:
    """Classes, turns of the frequent words at most, and how many words count as frequent and are broadcast."""

    classes: int = 64
    rounds: int = 12
    shared: int = 262_144


def token_keys(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all tokens of all texts, and where each text's tokens begin (and the end)."""
    parts = [(t or "").encode() for t in texts]
    raw = _LOWER[np.frombuffer(b" ".join([*parts, bytes(8)]), np.uint8)]
    inside = ~_BLANK[raw]
    inside[len(raw) - 8:] = False
    edge = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edge[::2], edge[1::2]
    eights = np.lib.stride_tricks.as_strided(raw, (max(len(raw) - 7, 0), 8), (1, 1))
    left, keys = ends - starts, (ends - starts).astype(np.uint64)
    live = np.flatnonzero(left <= LONG_WORD)
    at = starts[live]
    while len(live):
        rest = left[live]
        value = eights[at].view("<u8").ravel() & (~np.uint64(0) >> (8 * np.maximum(8 - rest, 0)).astype(np.uint64))
        with np.errstate(over="ignore"):
            keys[live] = mix(keys[live] * np.uint64(0x9E3779B97F4A7C15) + value)
        left[live] -= 8
        more = rest > 8
        live, at = live[more], at[more] + 8
    for i in np.flatnonzero(ends - starts > LONG_WORD).tolist():
        keys[i] = int.from_bytes(hashlib.blake2b(raw[starts[i]:ends[i]].tobytes(), digest_size=8).digest(), "little")
    shape = 8 * _MARK[raw[ends - 1]]
    wide = np.flatnonzero(raw > 127)
    if len(wide):
        first = wide[np.minimum(np.searchsorted(wide, starts), len(wide) - 1)]
        accented = (first >= starts) & (first < ends)
        shape += np.where(accented, 1 + (raw[first].astype(int) + raw[first + 1]) % 7, 0)
    keys = (keys >> np.uint64(6) << np.uint64(5)).astype(np.int64) | shape
    keys[keys == END] = SHAPES
    text_ends = np.searchsorted(starts, np.cumsum([len(p) + 1 for p in parts]))
    begins = np.concatenate([[0], text_ends + np.arange(1, len(parts) + 1)])
    out = np.full(len(keys) + len(parts), END, np.int64)
    word = np.ones(len(out), bool)
    word[begins[1:] - 1] = False
    out[word] = keys
    return out, begins


def _texts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows, a run of bounded size at a time, with their token keys and where each text's tokens begin."""
    for batch in batches:
        for part in chunks(batch.column(column), 2 << 20):
            rows = batch.slice(part.start, part.stop - part.start)
            yield rows, *token_keys(rows.column(column).to_pylist())


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each token occurs, by its key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*map(pa.array, np.unique(np.concatenate(held), return_counts=True))], ["key", "n"])

        for _, keys, _ in _texts(batches, 0):
            held.append(keys)
            if sum(map(len, held)) > COUNTED:
                yield out()
                held.clear()
        if held:
            yield out()

    return texts.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _packed(values: np.ndarray, begins: np.ndarray) -> pa.Array:
    """Runs of integers as a binary column; ``begins`` has the end as well."""
    return pa.Array.from_buffers(pa.binary(), len(begins) - 1, [
        None, pa.py_buffer((begins * values.itemsize).astype("<i4")), pa.py_buffer(values)])


def _sum_cells(parts: DataFrame, size: int) -> np.ndarray:
    """A square matrix from any number of (at, n)."""
    out = np.zeros(size * size)
    for row in parts.groupBy("at").agg(F.sum("n").alias("n")).collect():
        out[row["at"]] = row["n"]
    return out.reshape(size, size)


def _cells(total: np.ndarray) -> list[pa.Array]:
    """The cells of a matrix that are not 0."""
    at = np.flatnonzero(total)
    return [pa.array(at), pa.array(total.ravel()[at].astype(np.int64))]


def best_classes(near: np.ndarray, between: np.ndarray, clusters: int) -> np.ndarray:
    """For each word the class that makes the text likeliest, from the classes before and behind the word."""
    behind, size = np.log(between + ADDED), np.log(between.sum(0) + ADDED * len(between))
    gain = near[:, 0] @ behind + near[:, 1] @ behind.T - near.sum((1, 2))[:, None] * size
    return gain[:, :clusters].argmax(1)


def neighbour_counts(held: list[np.ndarray], units: int) -> tuple[np.ndarray, np.ndarray]:
    """How often units stand behind and before each unit: keys in order, and counts.

    ``held`` has pairs as ``before * units + behind`` and is emptied. This is where tasks
    hold most, so nothing is kept longer than it is needed.
    """
    pairs = np.concatenate(held)
    held.clear()
    pairs.sort()
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    n = np.diff(first, append=len(pairs)).astype(np.int32)
    pairs = pairs[first]
    del first
    before, behind = np.divmod(pairs, units)
    del pairs
    keys = np.concatenate([before * 2 * units + units + behind, behind * 2 * units + before])
    del before, behind
    order = np.argsort(keys, kind="stable")
    return keys[order], np.concatenate([n, n])[order]


class ClassModel:
    """A fitted model. ``score`` applies it; ``moves`` tells how many frequent words moved in each turn."""

    def __init__(self, texts: DataFrame, sizes: Sizes = Sizes()):
        """Fit to the one column of ``texts``."""
        limit_batches(texts.sparkSession, BATCH)
        self.sizes = sizes
        words = stored(word_counts(texts), "word_counts")
        ends = F.coalesce(F.sum(F.when(F.col("key") == END, F.col("n"))), F.lit(0))
        self.total, self.distinct, ends = map(int, words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), ends).first())
        top = self._frequent(words.where(F.col("key") != END))
        # Units of the neighbour counts: frequent words by key, then the end, then the shapes of all other words.
        self.placed, clusters = len(top), sizes.classes
        self.keys = np.append(top.column("key").to_numpy(), np.iinfo(np.int64).max)
        self.first = np.searchsorted(self.keys, np.arange(1 << LOOKUP_BITS) << (63 - LOOKUP_BITS)).astype(np.int32)
        self.counts = np.append(top.column("n").to_numpy(), ends)
        self.n_classes = clusters + 1 + SHAPES
        self.rank = np.empty(self.placed, np.int64)
        self.rank[np.lexsort((self.keys[:-1], -self.counts[:-1]))] = np.arange(self.placed)
        self.classes = np.concatenate([self.rank % clusters, np.arange(clusters, self.n_classes)])
        # Words of sides 0 and 1 move in turns; units of side 2 never do.
        self.side = np.append(self.rank // clusters % 2, np.full(1 + SHAPES, 2))
        self._cluster(self._neighbours(texts))
        self._place_rest(texts)
        self._probabilities()

    def _frequent(self, words: DataFrame) -> pa.Table:
        """The most frequent words in order of their keys, not more than may be broadcast."""
        level = F.floor(F.log2("n") * 16).cast("int")
        total, bound = 0, 1 << 30
        for row in words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # 16 for a power of two
            if (total := total + row["count"]) > self.sizes.shared:
                break
            bound = row["level"]
        found = words.where(level >= bound).toArrow()
        return found.take(pa.array(np.argsort(found.column("key").to_numpy())))

    def _units(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The unit of each token, and which tokens are not frequent."""
        at = self.first[keys >> (63 - LOOKUP_BITS)].astype(np.int64)
        behind = np.flatnonzero(self.keys[at] < keys)
        while len(behind):
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < keys[behind]]
        other = self.keys[at] != keys
        at[other] = self.placed + 1 + (keys[other] & (SHAPES - 1))
        end = keys == END
        at[end] = self.placed
        return at, np.flatnonzero(other & ~end)

    def _tool(self):
        """What tasks need of this model, without its DataFrames."""
        tool = object.__new__(ClassModel)
        tool.__dict__.update({k: v for k, v in self.__dict__.items() if k != "rest"})
        return tool

    def _neighbours(self, texts: DataFrame) -> DataFrame:
        """For each unit the units before it, and behind it (plus the number of units), with counts.

        Rows are in order of ``unit``, which is the unit plus its side times the number of units, so that a turn reads only one side.
        """
        units, shared = self.placed + 1 + SHAPES, texts.sparkSession.sparkContext.broadcast(self._tool())
        hot = np.ones(units, bool)  # the end and the shapes too
        hot[:self.placed] = self.rank < HOT
        names = np.arange(units) + self.side * units

        def rows(keys: np.ndarray, n: np.ndarray, part: int) -> pa.RecordBatch:
            owner = keys // (2 * units)
            begins = np.flatnonzero(np.diff(owner, prepend=-1))
            ends = np.append(begins, len(keys))
            owner = owner[begins] % units
            return pa.RecordBatch.from_arrays(
                [pa.array(names[owner]), pa.array(np.where(hot[owner], part, -1).astype(np.int32)),
                 _packed((keys % (2 * units)).astype("<i4"), ends), _packed(n.astype("<i8"), ends)], ["unit", "part", "near", "n"])

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, part = [], TaskContext.get().partitionId() % PARTS

            def out() -> pa.RecordBatch:
                return rows(*neighbour_counts(held, units), part)

            for _, keys, begins in _texts(batches, 0):
                ids, _ = shared.value._units(keys)
                before = np.concatenate([[end], ids[:-1]])  # a text begins behind an end, as all texts end in one
                held.append(before * units + ids)
                if sum(map(len, held)) > PAIRED:
                    del keys, begins, ids, before
                    yield out()
            if held:
                yield out()

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # The last unit of a batch may go on in the next.
            keys, n, part = np.zeros(0, np.int64), np.zeros(0, np.int64), TaskContext.get().partitionId()
            for batch in filter(len, batches):
                near = batch.column("near").to_pylist()
                owner = np.repeat(batch.column("unit").to_numpy(), [len(x) // 4 for x in near])
                keys = np.concatenate([keys, owner * 2 * units + np.frombuffer(b"".join(near), "<i4")])
                n = np.concatenate([n, np.frombuffer(b"".join(batch.column("n").to_pylist()), "<i8")])
                # Runs in order are merged fast by a stable sort.
                order = np.argsort(keys, kind="stable")
                keys = keys[order]
                first = np.flatnonzero(np.diff(keys, prepend=-1))
                keys, n = keys[first], np.add.reduceat(n[order], first)
                ready = np.searchsorted(keys, keys[-1] // (2 * units) * 2 * units)
                if ready:
                    yield rows(keys[:ready], n[:ready], part)
                keys, n = keys[ready:], n[ready:]
            if len(keys):
                yield rows(keys, n, part)

        kinds, end = "unit long, part int, near binary, n binary", self.placed
        once = stored(texts.mapInArrow(count, kinds).repartition("unit", "part").sortWithinPartitions("unit")
                      .mapInArrow(merge, kinds), "neighbours")
        # Units of whom many tasks have counts: by now there are a few parts of each, no longer than there are units.
        twice = stored(once.where("part >= 0").repartition("unit").sortWithinPartitions("unit").mapInArrow(merge, kinds), "neighbours")
        return once.where("part < 0").unionByName(twice).drop("part")

    def _cluster(self, neighbours: DataFrame) -> None:
        """Move the frequent words."""
        classes, placed, units = self.n_classes, self.placed, len(self.classes)
        clusters, of, self.moves = self.sizes.classes, self.classes, []

        def tables(batch: pa.RecordBatch, of: np.ndarray, left_out: np.ndarray | None = None) -> np.ndarray:
            """Per unit of a batch how often each class stands before it (but for units left out) and behind it."""
            near = batch.column(1).to_pylist()
            sizes = np.array([len(x) // 4 for x in near], np.int64)
            behind, other = np.divmod(np.frombuffer(b"".join(near), "<i4"), units)
            n = np.frombuffer(b"".join(batch.column(2).to_pylist()), "<i8")
            if left_out is not None:
                n = np.where((behind == 0) & left_out[other], 0, n)
            flat = np.bincount((np.repeat(np.arange(len(sizes)), sizes) * 2 + behind) * classes + of[other], n,
                               len(sizes) * 2 * classes)
            return flat.reshape(-1, 2, classes)

        def transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((classes, classes))
            for batch in batches:
                np.add.at(total, of[batch.column(0).to_numpy() % units], tables(batch, of)[:, 1])
            yield pa.RecordBatch.from_arrays(_cells(total), ["at", "n"])

        between = _sum_cells(neighbours.mapInArrow(transitions, "at long, n long"), classes)
        for turn in range(self.sizes.rounds if placed else 0):
            def move(batches: Iterator[pa.RecordBatch], of=of, between=between) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    best, names = best_classes(tables(batch, of), between, clusters), batch.column(0).to_numpy() % units
                    moved = best != of[names]
                    yield pa.RecordBatch.from_arrays([pa.array(names[moved]), pa.array(best[moved])], ["unit", "to"])

            first = turn % 2 * units
            side = neighbours.where(F.col("unit").between(first, first + units - 1))
            moved = side.mapInArrow(move, "unit long, to long").toArrow()
            new = of.copy()
            new[moved.column("unit").to_numpy()] = moved.column("to").to_numpy()

            def change(batches: Iterator[pa.RecordBatch], old=of, new=new) -> Iterator[pa.RecordBatch]:
                """What the moves change in the transitions; a pair of two moved words counts with the first of them."""
                total, moved = np.zeros((classes, classes)), old != new
                for batch in batches:
                    names = batch.column(0).to_numpy() % units
                    batch, names = batch.filter(pa.array(moved[names])), names[moved[names]]
                    for of, sign in ((old, -1), (new, 1)):
                        near = sign * tables(batch, of, moved)
                        np.add.at(total.T, of[names], near[:, 0])
                        np.add.at(total, of[names], near[:, 1])
                yield pa.RecordBatch.from_arrays(_cells(total), ["at", "n"])

            between = between + _sum_cells(side.mapInArrow(change, "at long, n long"), classes)
            of = new
            self.moves.append(len(moved))
            if turn and sum(self.moves[-2:]) * 50 < placed:
                break
        self.classes, self.between = of, between

    def _place_rest(self, texts: DataFrame) -> None:
        """Give every other word its best class, as the table ``rest``, and count transitions anew."""
        classes, clusters = self.n_classes, self.sizes.classes
        tool = texts.sparkSession.sparkContext.broadcast(self._tool())

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Classes before and behind each other word, and each other word that follows it."""
            model = tool.value
            for _, keys, _ in _texts(batches, 0):
                units, rare = model._units(keys)
                of = model.classes[units]
                before, behind = np.where(rare > 0, of[rare - 1], clusters), of[rare + 1]
                pairs = rare[behind > clusters]
                near = np.concatenate([before, classes + behind, np.full(len(pairs), -1)])
                after = np.concatenate([np.zeros(2 * len(rare), np.int64), keys[pairs + 1]])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([keys[rare], keys[rare], keys[pairs]])),
                                                  pa.array(near), pa.array(after)], ["key", "near", "next"])

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, total = tool.value, np.zeros((classes, classes))
            for batch in batches:
                lists = batch.column(1)
                both = lists.flatten()
                at = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())) * 2 * classes
                near = np.bincount(at + both.field(0).to_numpy(), both.field(1).to_numpy(), len(lists) * 2 * classes)
                near = near.reshape(-1, 2, classes)
                best, n = best_classes(near, model.between, clusters), near[:, 0].sum(1)
                # Pairs of two words of this kind are counted when both have their classes.
                near[:, :, clusters + 1:] = 0
                np.add.at(total.T, best, near[:, 0])
                np.add.at(total, best, near[:, 1])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n.astype(np.int64)), pa.array(best),
                                                  pa.nulls(len(lists), pa.int64())], names)
            at, n = _cells(total)
            yield pa.RecordBatch.from_arrays([pa.nulls(len(at), pa.int64()), n, pa.nulls(len(at), pa.int64()), at], names)

        names = ["key", "n", "class", "at"]
        found = stored(texts.mapInArrow(find, "key long, near long, next long"), "other_words")
        near = (found.where("near >= 0").groupBy("key", "near").agg(F.count("*").alias("n"))
                .groupBy("key").agg(F.collect_list(F.struct("near", "n")).alias("near")))  # two for each class at most
        placed = stored(near.mapInArrow(place, "key long, n long, class long, at long"), "word_classes")
        self.rest = placed.where("key is not null").drop("at")
        of = self.rest.select("key", "class")
        pairs = (found.where("near < 0").select("key", "next").join(of, "key")
                 .join(of.select(F.col("key").alias("next"), F.col("class").alias("to")), "next")
                 .select((F.col("class") * classes + F.col("to")).alias("at"), F.lit(1).cast("long").alias("n")))
        self.between[clusters + 1:] = self.between[:, clusters + 1:] = 0
        self.between += _sum_cells(placed.where("key is null").select("at", "n").unionByName(pairs), classes)

    def _probabilities(self) -> None:
        """Probabilities of the transitions and, up to a word's own count, of words within their classes."""
        of, shapes = self.classes[:self.placed + 1], self.sizes.classes + 1
        n, distinct = np.bincount(of, self.counts, self.n_classes), np.bincount(of, minlength=self.n_classes).astype(float)
        for r in self.rest.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
            n[r[0]] += r[1]
            distinct[r[0]] += r[2]
        # Unseen words are expected to have the shapes of words seen once.
        expected = n.copy()
        once = self.keys[:-1][self.counts[:-1] == 1] & (SHAPES - 1)
        expected[shapes:] += np.bincount(once, minlength=SHAPES)
        for r in self.rest.where("n = 1").groupBy(F.col("key").bitwiseAND(SHAPES - 1)).count().collect():
            expected[shapes + r[0]] += r[1]
        follow = self.between + PRIOR * (expected + 1) / (expected + 1).sum()
        self.log_follow = np.log10(follow / follow.sum(1, keepdims=True))
        self.log_size = np.log10(n + ADDED * np.maximum(distinct, 1))

    def score(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """Per document: n_tokens, n_known (seen in training), base_score (by word counts alone) and score, in log10."""
        tool = docs.sparkSession.sparkContext.broadcast(self._tool())
        log_total = float(np.log10(self.total + ADDED * (self.distinct + 1)))
        kind = docs.schema[key].dataType.simpleString()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """A row for each text, with what frequent words add, and one for each other token."""
            model, row = tool.value, TaskContext.get().partitionId() << 40
            log_counts, clusters = np.log10(model.counts + ADDED), model.sizes.classes
            for rows, keys, begins in _texts(batches, 1):
                units, rare = model._units(keys)
                of = model.classes[units]
                common = np.ones(len(keys), bool)
                common[rare] = False
                before = np.concatenate([[clusters], of[:-1]])
                own = np.zeros(len(keys))
                own[common] = log_counts[units[common]]
                inside = np.where(common, own - model.log_size[of], 0)
                inside += np.where(common & np.concatenate([[True], common[:-1]]), model.log_follow[before, of], 0)
                known = common & (keys != END) | (keys == END) & (model.counts[-1] > 0)
                sizes, at = np.diff(begins), begins[:-1]
                names = row + np.arange(len(sizes))
                row += len(sizes)
                none = pa.nulls(len(sizes), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), rows.column(0), pa.array(sizes), pa.array(np.add.reduceat(known.astype(np.int64), at)),
                     pa.array(np.add.reduceat(own - log_total, at)), pa.array(np.add.reduceat(inside, at)), none, none, none, none],
                    columns)
                if len(rare):
                    # Classes of neighbours, or -1 for a word that is looked up as well; the later of two such has the earlier's key.
                    behind_rare = ~common[rare - 1] & (rare > 0)
                    first = np.where(behind_rare, -1, before[rare])
                    then = np.where(common[rare + 1], of[rare + 1], -1)
                    earlier = pa.array(np.where(behind_rare, keys[rare - 1], 0), mask=~behind_rare)
                    none = pa.nulls(len(rare), pa.float64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(names, sizes)[rare]), pa.nulls(len(rare), rows.column(0).type),
                         *[pa.nulls(len(rare), pa.int64())] * 2, none, none, pa.array(keys[rare]), earlier, pa.array(first), pa.array(then)],
                        columns)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """What each other token adds, given its count and class and, where it needs it, the class of the word before."""
            model = tool.value
            shapes = model.sizes.classes + 1
            for batch in batches:
                row, keys, earlier, before, behind, n, of, of_earlier = (
                    batch.column(i).fill_null(-1).to_numpy(zero_copy_only=False) for i in range(8))
                of = np.where(of < 0, shapes + (keys & (SHAPES - 1)), of)
                of_earlier = np.where(of_earlier < 0, shapes + (earlier & (SHAPES - 1)), of_earlier)
                own = np.log10(np.maximum(n, 0) + ADDED)
                score = own - model.log_size[of] + model.log_follow[np.where(before < 0, of_earlier, before), of]
                score += np.where(behind < 0, 0, model.log_follow[of, behind])
                order = np.argsort(row, kind="stable")
                first = np.flatnonzero(np.diff(row[order], prepend=-1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[order][first]), *(pa.array(np.add.reduceat(x[order], first) if len(first) else x)
                                                    for x in ((n > 0).astype(np.int64), own, score))], more)

        columns = ["row", "id", "n", "known", "base", "score", "key", "earlier", "before", "behind"]
        more = ["row", "more_known", "more_base", "more_score"]
        parts = stored(docs.select(key, text).mapInArrow(
            run, f"row long, id {kind}, n long, known long, base double, score double, key long, earlier long, before long, "
                 "behind long"), "scored_texts")
        of = self.rest.select("key", F.col("n").alias("times"), "class")
        rare = parts.where("key is not null").select("row", "key", "earlier", "before", "behind").join(of, "key", "left")
        names = ["row", "key", "earlier", "before", "behind", "times", "class"]
        # Only the few tokens behind another such word need a second look-up.
        alone = rare.where("earlier is null").select(*names, F.lit(None).cast("long").alias("of_earlier"))
        chained = rare.where("earlier is not null").join(
            of.select(F.col("key").alias("earlier"), F.col("class").alias("of_earlier")), "earlier", "left").select(*names, "of_earlier")
        added = (alone.unionByName(chained).mapInArrow(add, "row long, more_known long, more_base double, more_score double")
                 .groupBy("row").agg(*(F.sum(c).alias(c) for c in more[1:])))
        sums = [F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in ("known", "base", "score")]
        return parts.where("key is null").join(added, "row", "left").select(
            F.col("id").alias(key), F.col("n").alias("n_tokens"), sums[0].alias("n_known"),
            F.lit(self.total).cast("long").alias("train_tokens"), sums[1].alias("base_score"), sums[2].alias("score"))
