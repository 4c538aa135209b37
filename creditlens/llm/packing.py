"""Packing token pieces into sequences of fixed capacity by exact complements."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.encoding import encoder, read_vocabulary, runs
from creditlens.llm.workspace import with_position, written


def cut_documents(docs: DataFrame, vocabulary_path: str, end: int, capacity: int) -> DataFrame:
    """Token pieces of every document (doc_id, text): its ids and the id ``end``, cut only where longer than ``capacity``.

    Returns doc_id, piece (from 0), start (ids of the document before it), length and ids
    (little-endian unsigned 32-bit). A null text counts as empty.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value).encode
        for batch in batches:
            done = 0
            for texts in runs(batch.column(1)):
                ids, lengths = encode(texts)
                ids = np.insert(ids.astype("<u4"), np.cumsum(lengths), end)
                lengths = lengths + 1
                pieces = -(-lengths // capacity)
                row = np.repeat(np.arange(len(lengths)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                size = np.minimum(capacity, lengths[row] - piece * capacity)
                offsets = 4 * np.concatenate([[0], np.cumsum(size)])
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                columns = [batch.column(0).take(pa.array(row + done)), pa.array(piece, pa.int32()), pa.array(piece * capacity), pa.array(size), data.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids"])
                done += len(lengths)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


class Stock:
    """How many pieces of each length are left, with an index of their sums.

    The indexes are bit sets: bit x of ``single`` says that length x is there; ``pairs``
    has the sums of two lengths, mirrored so that one shift and one AND name every length
    that makes a given sum with some pair.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left, self.capacity = Counter(counts), capacity
        self.single = sum(1 << x for x, n in counts.items() if n > 0)
        self._index_pairs()

    def _index_pairs(self) -> None:
        mirrored = sum(1 << (self.capacity - x) for x, n in self.left.items() if n > 0)
        self.pairs = 0
        for x in (x for x, n in self.left.items() if n > 0):
            self.pairs |= mirrored >> x

    def times(self, lengths: tuple[int, ...]) -> int:
        """How often this combination can be taken."""
        return min(self.left[x] // n for x, n in Counter(lengths).items())

    def take(self, lengths: tuple[int, ...], times: int) -> None:
        for x in lengths:
            self.left[x] -= times
            if not self.left[x]:
                self.single &= ~(1 << x)

    def largest(self, gap: int) -> int:
        """The largest length left that fits the gap, 0 if none does."""
        return (self.single & ((2 << gap) - 1)).bit_length() - 1 if self.single & ((2 << gap) - 1) else 0

    def _pair(self, held: tuple[int, ...], gap: int) -> tuple[int, ...] | None:
        for x in range(self.largest(gap - 1), (gap - 1) // 2, -1) if gap > 1 else ():
            if self.left[x] and self.left[gap - x] and self.times((*held, x, gap - x)):
                return x, gap - x
        return None

    def complement(self, length: int) -> tuple[int, ...] | None:
        """One, two or three lengths left that fill the gap beside ``length`` exactly."""
        gap = self.capacity - length
        if self.left[gap] and self.times((length, gap)):
            return (gap,)
        if gap < 2:
            return None
        if pair := self._pair((length,), gap):
            return pair
        for most in (8, self.capacity):  # the index of pairs may name lengths used up meanwhile: then all of a fresh one
            firsts, tried = (self.pairs >> length) & self.single & ((1 << gap) - 1), 0
            while firsts and tried < most:
                x = firsts.bit_length() - 1
                if self.times((length, x)) and (pair := self._pair((length, x), gap - x)):
                    return x, *pair
                firsts ^= 1 << x
                tried += 1
            if not firsts:
                return None
            self._index_pairs()
        return None


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Best-fit decreasing: every length, longest first, goes to the fullest open sequence with room for it.

    Sequences with equal content are handled at once. A sequence that takes a length is then the fullest one with
    room for it, so it takes as many pieces of this length as it can hold before the next one does.
    """
    room: dict[int, list[tuple[Counter, int]]] = {}  # open sequences and their number by the room left
    rooms = 0  # bit set of the rooms that are there
    for length in sorted((x for x, n in counts.items() if n > 0), reverse=True):
        left = counts[length]
        while left:
            fitting = rooms >> length
            gap = length + (fitting & -fitting).bit_length() - 1 if fitting else capacity
            held, number = room[gap].pop() if fitting else (Counter(), left)
            if fitting and not room[gap]:
                rooms ^= 1 << gap
            each = min(gap // length, left)
            times = min(number, left // each)
            left -= each * times
            for content, n, free in ((held + Counter({length: each}), times, gap - each * length), (held, number - times if fitting else 0, gap)):
                if n:
                    room.setdefault(free, []).append((content, n))
                    rooms |= 1 << free
    return [x for kinds in room.values() for x in kinds]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Which lengths share a sequence, and how many such sequences there are.

    ``counts`` has the number of pieces by length. From the longest down, pieces take
    complements that fill their sequence exactly, as often as the stock allows; the rest is packed by best fit.
    Exact combinations can use up short pieces that many others need, so plans that stop looking for them
    at shorter or longer pieces are made too, the last one by best fit alone, and the one with the fewest
    sequences is taken. Work and result depend on the number of different lengths, not on the number of pieces.
    """
    least_possible = -(-sum(x * n for x, n in counts.items()) // capacity)
    best = None
    for shortest in (1, capacity // 4, capacity // 3, capacity // 2, capacity):
        plan, stock = [], Stock(counts, capacity)
        for length in sorted((x for x in counts if shortest <= x < capacity), reverse=True):
            while stock.left[length] and (rest := stock.complement(length)):
                times = stock.times((length, *rest))
                plan.append((Counter((length, *rest)), times))
                stock.take((length, *rest), times)
        plan += best_fit(stock.left, capacity)
        total = sum(n for _, n in plan)
        if best is None or total < best[0]:
            best = total, plan
        if best[0] == least_possible:
            break
    return best[1]


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece (column ``length``, 1 to ``capacity``) a sequence_id and its offset there.

    All other columns stay, but for ones named like the two new ones. Sequences are numbered from 0 and hold their
    pieces without gaps. Only the number of pieces by length reaches the driver, at most ``capacity`` numbers;
    pieces are then matched to the plan by their place in the order of lengths.
    """
    kept = [x for x in pieces.columns if x not in ("sequence_id", "offset")]
    pieces = written(pieces.select(F.struct(*kept).alias("piece"), "length"), "pieces")  # read three times below
    placed = with_position(pieces, "length", name="position")
    counts = dict(sorted((x.length, x.n) for x in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()))
    next_place = dict(zip(counts, np.cumsum([0, *counts.values()]).tolist()))
    table, sequence = [], 0  # first position, its sequence, pieces of this length in each, length, first offset
    for held, times in plan_sequences(counts, capacity):
        offset = 0
        for length, n in held.items():
            table.append((next_place[length], sequence, n, length, offset))
            next_place[length] += n * times
            offset += n * length
        sequence += times
    plan = pieces.sparkSession.sparkContext.broadcast(np.array(sorted(table), np.int64).reshape(-1, 5).T)

    @F.arrow_udf("sequence_id long, offset long")
    def settle(position: pa.Array) -> pa.Array:
        first, sequence, n, length, offset = plan.value
        place = position.to_numpy()
        row = np.searchsorted(first, place, "right") - 1
        nth = place - first[row]
        return pa.StructArray.from_arrays([pa.array(sequence[row] + nth // n[row]), pa.array(offset[row] + nth % n[row] * length[row])], ["sequence_id", "offset"])

    place = settle.asNondeterministic()("position")
    return placed.withColumn("place", place).select("piece.*", "place.*")


def pack_documents(docs: DataFrame, vocabulary_path: str, end: int = 1, capacity: int = 4096) -> DataFrame:
    """Documents (doc_id, text) as token pieces packed into sequences: the columns of cut_documents and pack."""
    return pack(cut_documents(docs, vocabulary_path, end, capacity), capacity)
