"""Ranked lexical search: all query terms are found in one scan of each text, without an index of the documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import Automaton
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from creditlens.llm.contamination import LETTERS
from creditlens.llm.encoding import ragged_take, runs

# Query text searched for in one pass, which bounds the automaton: some 100 bytes for each byte of distinct terms.
BLOCK_BYTES = 1 << 20
# Bytes of text scanned, (document, query) scores held and term weights added up at a time.
SCAN_BYTES, CELLS, ADDENDS = 1 << 20, 1 << 21, 1 << 21


class TermScanner:
    """Counts the terms of a block of queries in texts.

    The automaton holds every distinct term between two guards, so that it only matches whole
    terms; ``start``, ``size``, ``query`` and ``times`` map its output to the queries that hold the term.
    """

    def __init__(self, queries: list[Row], first: int, id_type: pa.DataType):
        """``queries``: rows of item_id and text; ``first``: the number of queries in earlier blocks."""
        self.first, self.ids = first, pa.array([x.item_id for x in queries], id_type)
        held = [Counter((x.text or "").encode("utf-8", "replace").translate(LETTERS).split()) for x in queries]
        places: dict[bytes, list[tuple[int, int]]] = {}
        for i, terms in enumerate(held):
            for term, n in terms.items():
                places.setdefault(term, []).append((i, n))
        self.automaton = Automaton()
        for i, term in enumerate(places):
            self.automaton.add_word(f" {term.decode('latin-1')} ", i)
        self.automaton.make_automaton()
        self.size = np.fromiter(map(len, places.values()), np.int64, len(places))
        self.start = np.cumsum(self.size) - self.size
        self.query, self.times = np.array([*chain.from_iterable(places.values())], np.int64).reshape(-1, 2).T

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of terms of each text, and (text, query term, occurrences) for all that occur."""
        whole = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts.cast(pa.binary()))
        data = b" %b " % pc.binary_join(whole, b" ")[0].as_py().translate(LETTERS)
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        begins = np.cumsum(sizes) - sizes + 1
        letter = np.frombuffer(data, np.uint8) != 32
        terms = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
        lengths = np.diff(np.searchsorted(terms, np.append(begins, len(data))))
        ends, found = np.fromiter(chain.from_iterable(self.automaton.iter(data.decode("latin-1"))), np.int64).reshape(-1, 2).T
        keys, times = np.unique((np.searchsorted(begins, ends, "left") - 1) * len(self.size) + found, return_counts=True)
        return lengths, keys // len(self.size), keys % len(self.size), times

    def score(self, texts: int, text: np.ndarray, term: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Sum of the values of the query's terms for every text (rows) and query (columns)."""
        total = np.zeros(texts * len(self.ids), np.int64)
        run = np.cumsum(self.size[term]) // ADDENDS
        for part in np.split(np.arange(len(term)), np.flatnonzero(np.diff(run)) + 1):
            start, size = self.start[term[part]], self.size[term[part]]
            cells = np.repeat(text[part] * len(self.ids), size) + ragged_take(self.query, start, size)
            np.add.at(total, cells, np.repeat(value[part], size) * ragged_take(self.times, start, size))
        return total.reshape(texts, -1)


def _texts(batch: pa.RecordBatch, column: int, limit: int) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts (null: empty) of at most ``limit`` rows, each with the number of rows before it."""
    done = 0
    for run in runs(pc.fill_null(batch.column(column), ""), SCAN_BYTES):
        for start in range(0, len(run), limit):
            part = run.slice(start, limit)
            yield done, part
            done += len(part)


def _statistics(docs: DataFrame, scanner: Broadcast) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each query term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, filled, total = np.zeros(len(scanner.value.size), np.int64), 0, 0
        for batch in batches:
            for _, texts in _texts(batch, 0, len(batch)):
                lengths, _, term, _ = scanner.value.count(texts)
                held += np.bincount(term, minlength=len(held))
                filled, total = filled + np.count_nonzero(lengths), total + lengths.sum()
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *found]), pa.array([filled, total, *held[found]])], names=["term", "n"])

    # One row per query term of the block, however many documents there are.
    sums = dict(docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    return sums.get(-2, 0), sums.get(-1, 0), np.array([sums.get(i, 0) for i in range(len(scanner.value.size))], np.int64)


def _best(score: np.ndarray, query: np.ndarray, doc: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best rows of every query: highest score first, then smallest doc."""
    order = np.lexsort((doc, -score, query))
    first = np.append(True, np.diff(query[order]) > 0)[: len(order)]
    return order[np.arange(len(order)) - np.flatnonzero(first)[np.cumsum(first) - 1] < k]


def _candidates(docs: DataFrame, scanner: Broadcast, id_type: str, k: int) -> DataFrame:
    """The k best documents of each partition for every query of the block."""
    filled, total, held = _statistics(docs, scanner)
    weight = np.array([int(1000 * log((2 * filled + 2) / (2 * int(n) + 1))) for n in held], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = scanner.value
        best = [np.zeros(0, np.int64)] * 3  # score, query, doc_id
        least = np.ones(len(scan.ids), np.int64)  # no lower score can still enter
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for done, texts in _texts(batch, 1, max(1, CELLS // len(scan.ids))):
                lengths, text, term, times = scan.count(texts)
                length = 75 + 25 * lengths * filled // max(1, total)
                score = scan.score(len(texts), text, term, weight[term] * (10**9 * times // (1000 * times + 12 * length[text])))
                if len(score) >= k:
                    least = np.maximum(least, np.partition(score, len(score) - k, axis=0)[len(score) - k])
                row, query = np.nonzero(score >= least)
                best = [np.concatenate(x) for x in zip(best, (score[row, query], query, ids[done + row]))]
                keep = _best(*best, k)
                best = [x[keep] for x in best]
        score, query, doc = best
        yield pa.RecordBatch.from_arrays([pa.array(scan.first + query), scan.ids.take(pa.array(query)), pa.array(doc), pa.array(score)], names=["query", "item_id", "doc_id", "score"])

    named = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return named.mapInArrow(search, f"query long, item_id {id_type}, doc_id long, score long")


def _blocks(items: DataFrame) -> Iterator[TermScanner]:
    block, size, first = [], 0, 0
    id_type = to_arrow_type(items.schema["item_id"].dataType)
    for row in items.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append(row)
        size += len(row.text)
        if size >= BLOCK_BYTES:
            yield TermScanner(block, first, id_type)
            block, size, first = [], 0, first + len(block)
    yield TermScanner(block, first, id_type)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for the terms of every item (item_id, text).

    Terms are runs of letters, digits and all signs beyond ASCII; A-Z count as a-z. N documents
    hold a term at all, L terms in all; a document has n terms, tf of one kind, and df documents
    hold that kind. With w = floor(1000 ln((2N + 2) / (2df + 1))) and m = 75 + 25nN div L, the
    document scores the sum of w * (10^9 tf div (1000 tf + 12m)) over the item's terms, repeats
    included.

    Returns item_id, rank (from 1), doc_id and score, for scores above 0; equal scores follow
    by doc_id. Null texts have no terms. Rows without a doc_id (an integer) count in N, L and df but
    are not ranked; rows that repeat a doc_id are ranked each. Every row of ``items`` is ranked by
    itself, also where item_ids are null or repeat. Items come in blocks of bounded size, each
    broadcast for two scans of the documents, which are never shuffled: only the k best of every
    partition are.
    """
    context, found = docs.sparkSession.sparkContext, None
    id_type = items.schema["item_id"].dataType.simpleString()
    for scanner in _blocks(items):
        if len(scanner.size):
            fresh = _candidates(docs, context.broadcast(scanner), id_type, k)
            found = fresh if found is None else found.unionAll(fresh)
    if found is None:
        return items.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    order = (F.desc("score"), "doc_id")
    # The partitions' best are first thinned out in groups, so that no task ranks those of all partitions.
    grouped = found.withColumn("group", F.spark_partition_id() % 64)
    thinned = grouped.withColumn("rank", F.row_number().over(Window.partitionBy("query", "group").orderBy(*order))).where(F.col("rank") <= k)
    ranked = thinned.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
