"""Benchmark passages inside documents, found by Wu-Manber search over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from creditlens.llm.encoding import ragged_take, runs
from creditlens.llm.workspace import written

# Letters, digits and all bytes beyond ASCII make words; A-Z count as a-z.
LETTERS = bytes(x + 32 if 65 <= x <= 90 else x if 48 <= x <= 57 or 97 <= x <= 122 or x > 127 else 32 for x in range(256))
# Benchmark text searched for in one pass over the documents, which bounds the broadcast: some 15 bytes for each of these.
BLOCK_BYTES = 8 << 20
# Window ends that one lane looks at, and the words hashed to choose test strings.
LANE, SUFFIX = 512, 4
MIX = 0x9E3779B97F4A7C15


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the number of words of each text (null: none)."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    lowered = bytes(data[bounds[0] : bounds[-1]]).translate(LETTERS) if data else b""
    split = pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds - bounds[0]), pa.py_buffer(lowered)))
    flat = split.flatten()
    real = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    ends = np.concatenate([[0], np.cumsum(split.value_lengths().to_numpy())])
    before = np.concatenate([[0], np.cumsum(real)])
    return flat.filter(pa.array(real)), np.diff(before[ends])


class Windows:
    """Distinct test strings of one length in words, with their shift table and suffix buckets."""

    def __init__(self, strings: np.ndarray, items: np.ndarray):
        """``strings``: one row of word numbers each; ``items``: the item each came from."""
        self.strings, which = np.unique(strings.astype(np.int32), axis=0, return_inverse=True)
        self.length = strings.shape[1]
        which = which.reshape(-1)
        order = np.lexsort((items, which))
        self.items = items[order]
        self.item_ends = np.cumsum(np.bincount(which, minlength=len(self.strings)))
        self.block = min(2, self.length)
        # Where no test string holds a block, the window can move past it.
        self.size = 1 << max(16, (8 * len(self.strings)).bit_length())  # neighbouring windows share their blocks
        self.shift = np.full(self.size, self.length - self.block + 1, np.uint8)
        for end in range(self.block - 1, self.length):
            np.minimum.at(self.shift, self._block(self.strings[:, : end + 1].T), np.uint8(self.length - 1 - end))
        suffixes = self._suffix(self.strings.T)
        self.by_suffix = np.argsort(suffixes, kind="stable")
        self.suffixes = suffixes[self.by_suffix]

    def _hash(self, columns: list[np.ndarray]) -> np.ndarray:
        value = np.zeros(len(columns[0]), np.uint64)
        for x in columns:
            value = (value ^ x.astype(np.uint64)) * np.uint64(MIX)
            value ^= value >> np.uint64(29)
        return value

    def _block(self, columns: np.ndarray) -> np.ndarray:
        return (self._hash(list(columns[-self.block :])) % np.uint64(self.size)).astype(np.int64)

    def _suffix(self, columns: np.ndarray) -> np.ndarray:
        return self._hash(list(columns[-SUFFIX:]))

    def find(self, text: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(last word, test string) of every occurrence within the texts text[start:stop].

        Long texts are cut into lanes that share no window end, and all lanes move at once.
        """
        first = starts + self.length - 1
        lanes = np.maximum(0, -(-(stops - first) // LANE))
        nth = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = np.repeat(first, lanes) + nth * LANE
        limit = np.minimum(at + LANE, np.repeat(stops, lanes))
        found = [np.zeros(0, np.int64)]
        while len(at):
            shift = self.shift[self._block([text[at - i] for i in range(self.block - 1, -1, -1)])]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            keep = at < limit
            at, limit = at[keep], limit[keep]
        ends = np.concatenate(found)
        keys = self._suffix([text[ends - i] for i in range(min(SUFFIX, self.length) - 1, -1, -1)])
        low, high = np.searchsorted(self.suffixes, keys), np.searchsorted(self.suffixes, keys, "right")
        ends = np.repeat(ends, high - low)
        strings = ragged_take(self.by_suffix, low, high - low)
        for i in range(self.length):  # the direct comparison
            same = text[ends - i] == self.strings[strings, self.length - 1 - i]
            ends, strings = ends[same], strings[same]
        return ends, strings

    def owners(self, text: np.ndarray, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(text, item) pairs for pairs of a text and a test string."""
        pairs = np.unique(np.stack([text, strings]), axis=1)
        start = np.concatenate([[0], self.item_ends])[pairs[1]]
        count = self.item_ends[pairs[1]] - start
        return np.repeat(pairs[0], count), ragged_take(self.items, start, count)


class Searcher:
    """Finds the windows of one block of benchmark items in texts."""

    def __init__(self, items: list[Row], window: int):
        self.names = [x.item for x in items]
        flat, lengths = words(pa.array([x.text for x in items], pa.string()))
        self.vocabulary = pc.unique(flat)
        numbers = self._numbers(flat)
        starts = np.cumsum(lengths) - lengths
        self.windows = []
        for size in np.unique(np.minimum(lengths, window)).tolist():
            own = np.flatnonzero(np.minimum(lengths, window) == size)
            count = np.maximum(1, lengths[own] - size + 1)
            if size:
                begin = np.repeat(starts[own] - np.cumsum(count) + count, count) + np.arange(count.sum())
                self.windows.append(Windows(numbers[begin[:, None] + np.arange(size)], np.repeat(own, count)))

    def _numbers(self, flat: pa.Array) -> np.ndarray:
        """Each word's number in the benchmark's vocabulary, 0 for a word outside it."""
        return pc.fill_null(pc.add(pc.index_in(flat, self.vocabulary), 1), 0).to_numpy(zero_copy_only=False)

    def search(self, texts: pa.Array) -> Iterator[tuple[int, list[dict], list[str]]]:
        """Number of words, hit stretches and names of the items found, for every text."""
        flat, lengths = words(texts)
        numbers, stops = self._numbers(flat), np.cumsum(lengths)
        starts = stops - lengths
        edge, pairs = np.zeros(len(numbers) + 1, np.int64), [np.zeros((2, 0), np.int64)]
        for group in self.windows:
            ends, strings = group.find(numbers, starts, stops)
            np.add.at(edge, ends - group.length + 1, 1)
            np.add.at(edge, ends + 1, -1)
            pairs.append(np.stack(group.owners(np.searchsorted(stops, ends, "right"), strings)))
        hit = np.cumsum(edge)[:-1] > 0
        border = np.zeros(len(hit) + 1, bool)
        border[starts] = True  # stretches end with their text
        begins = np.flatnonzero(hit & (border[:-1] | ~np.append(False, hit)[:-1]))
        closes = np.flatnonzero(hit & (border[1:] | ~np.append(hit, False)[1:])) + 1
        owner = np.searchsorted(stops, begins, "right")
        stretches: dict[int, list] = {}
        for text, begin, close in zip(owner.tolist(), (begins - starts[owner]).tolist(), (closes - starts[owner]).tolist()):
            stretches.setdefault(text, []).append({"start": begin, "stop": close})
        names: dict[int, set] = {}
        for text, item in np.unique(np.concatenate(pairs, axis=1), axis=1).T.tolist():
            if self.names[item] is not None:
                names.setdefault(text, set()).add(self.names[item])
        for i, n in enumerate(lengths.tolist()):
            yield n, stretches.get(i, []), sorted(names.get(i, ()))


def _found(searcher: Broadcast, text: str) -> Column:
    @F.arrow_udf("n_words long, hits array<struct<start: int, stop: int>>, items array<string>")
    def search(texts: pa.Array) -> pa.Array:
        rows = [x for run in runs(texts) for x in searcher.value.search(run)]
        kinds = (pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])), pa.list_(pa.string()))
        columns = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["n_words", "hits", "items"])

    return search.asNondeterministic()(text)  # evaluated once, though several columns use it


def _blocks(items: DataFrame) -> Iterator[list[Row]]:
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null").toLocalIterator():
        block.append(row)
        size += len(row.text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def find_benchmark_text(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` with a column ``overlap``: what each text shares with benchmark items (item_id, text).

    A window is ``window`` consecutive words of an item; a shorter item is one window as a
    whole, one without words is none. overlap holds n_words, hits (stretches of words,
    from start up to stop, that lie in any occurrence of a window) and items (distinct
    item_ids with windows here, as sorted strings; an item without an id is searched for but not
    named). A null text has no words. Items come in blocks of bounded size, each broadcast
    for one pass over the documents, which are never shuffled.
    """
    context, found = docs.sparkSession.sparkContext, None
    for block in _blocks(items):
        fresh = _found(context.broadcast(Searcher(block, window)), "text")
        if found is None:
            found = docs.withColumn("overlap", fresh)
            continue
        both = written(found, "overlap").withColumn("fresh", fresh)
        merged = F.struct(
            "overlap.n_words",
            F.concat("overlap.hits", "fresh.hits").alias("hits"),
            F.array_sort(F.array_union("overlap.items", "fresh.items")).alias("items"),
        )
        found = both.withColumn("overlap", merged).drop("fresh")
    return found


def hit_words(overlap: str = "overlap") -> Column:
    """Number of words inside any hit stretch."""
    def covered(state: Column, hit: Column) -> Column:
        fresh = F.greatest(F.lit(0), hit.stop - F.greatest(state.upto, hit.start))
        return F.struct(F.greatest(state.upto, hit.stop).alias("upto"), (state.n + fresh).alias("n"))

    start = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.array_sort(F.col(f"{overlap}.hits")), start, covered, lambda x: x.n)


def contaminated(overlap: str = "overlap") -> Column:
    """True where hit words make up a twentieth of the text or more."""
    hits = hit_words(overlap)
    return (hits > 0) & (20 * hits >= F.col(f"{overlap}.n_words"))


def without_benchmark_text(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` without its contaminated documents; all columns stay as they are."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    return find_benchmark_text(rows, items, window).where(~contaminated()).select("doc.*")
