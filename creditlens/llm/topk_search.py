"""Exact top-k vector search by distributed histogram selection."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.workspace import new_folder, written

# Queries held by every task at once (the broadcast block), bins per refinement, and
# scores worked out at a time.
QUERY_BLOCK, BINS, SCORES = 4096, 1024, 4_000_000
EXACT = 1 << 53  # doubles hold every integer up to here


def integer_vectors(df: DataFrame, key: str, vector: str, scale: int = 256) -> DataFrame:
    """id and floor(scale * x) of every vector; vectors that are null or hold a null or non-finite x are left out."""
    x = F.col(vector)
    usable = x.isNotNull() & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return df.where(usable).select(
        F.col(key).cast("long").alias("id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"),
    )


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows; a shorter one ends in zeros, what lies beyond ``width`` meets only zeros."""
    bounds = vectors.offsets.to_numpy().astype(np.int64)
    lengths, flat = np.diff(bounds), vectors.values.to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(bounds[0], bounds[-1]) - np.repeat(bounds[:-1], lengths)
    out = np.zeros((len(lengths), width), np.int64)
    inside = column < width
    out[row[inside], column[inside]] = flat[bounds[0] : bounds[-1]][inside]
    return out


def _scores(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple]:
    """(candidate ids, score matrix, mask of pairs that count) for one run of candidates after another."""
    step = max(1, SCORES // len(ids))
    largest = float(np.abs(queries).sum(axis=1).max(initial=0))
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            found = part.column(0).to_numpy()
            other = _matrix(part.column(1), queries.shape[1])
            exact = largest * float(np.abs(other).max(initial=0)) < EXACT
            kind = np.float64 if exact else np.int64  # matrix products of doubles are much faster
            scores = (queries.astype(kind) @ other.T.astype(kind)).astype(np.int64)
            yield found, scores, ids[:, None] != found[None, :]


def _select_block(candidates: DataFrame, largest: int, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The k best candidates of each query of one block; no component of a candidate is beyond ``largest``."""
    spark = candidates.sparkSession
    block = spark.sparkContext.broadcast((ids, queries))
    reach = largest * int(np.abs(queries).sum(axis=1).max(initial=0))
    # The kth best score of each query lies in [low, low + width); above: scores beyond that.
    low, above, width = np.full(len(ids), -reach, np.int64), np.zeros(len(ids), np.int64), 2 * reach + 1
    while width > 1:
        step = -(-width // BINS)
        state = spark.sparkContext.broadcast((low, above))

        def histogram(batches: Iterator[pa.RecordBatch], state=state, width=width, step=step) -> Iterator[pa.RecordBatch]:
            (ids, queries), (low, above) = block.value, state.value
            bins = np.zeros((len(ids), BINS), np.int64)
            for _, scores, counts in _scores(batches, ids, queries):
                place = scores - low[:, None]
                row, column = np.nonzero(counts & (place >= 0) & (place < width))
                cell = row * BINS + place[row, column] // step
                bins += np.bincount(cell, minlength=bins.size).reshape(bins.shape)
            # A bin below this task's own kth best score can't hold the kth best of all.
            higher = np.cumsum(bins[:, ::-1], axis=1)[:, ::-1] - bins
            row, column = np.nonzero((bins > 0) & (higher + above[:, None] < k))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (row, column, bins[row, column])], names=["query", "bin", "n"])

        counted = candidates.mapInArrow(histogram, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("query").orderBy(F.desc("bin"))
        # At most one row per query of the block comes to the driver: its bin with the kth best score.
        found = (
            counted.withColumn("upto", F.sum("n").over(down))
            .join(F.broadcast(spark.createDataFrame(enumerate(above.tolist()), "query long, above long")), "query")
            .where((F.col("upto") + F.col("above") >= k) & (F.col("upto") - F.col("n") + F.col("above") < k))
            .select("query", "bin", F.col("upto") - F.col("n"))
            .collect()
        )
        # Queries with fewer than k candidates keep the lowest bin, and so all candidates.
        for query, place, higher in found:
            low[query] += place * step
            above[query] += higher
        width = step
    limits = spark.sparkContext.broadcast(low)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (ids, queries), low = block.value, limits.value
        kept = np.zeros((3, 0), np.int64)  # query row, score, candidate id
        for found, scores, counts in _scores(batches, ids, queries):
            order = np.argsort(found, kind="stable")
            scores, counts, found = scores[:, order], counts[:, order], found[order]
            tie = counts & (scores == low[:, None])
            tie &= np.cumsum(tie, axis=1) <= k  # of equal scores the smallest ids
            row, column = np.nonzero(tie | (counts & (scores > low[:, None])))
            kept = np.concatenate([kept, [row, scores[row, column], found[column]]], axis=1)
            kept = kept[:, np.lexsort((kept[2], -kept[1], kept[0]))]
            first = np.searchsorted(kept[0], kept[0])
            kept = kept[:, np.arange(kept.shape[1]) - first < k]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[kept[0]], kept[2], kept[1])], names=["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        candidates.mapInArrow(best, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The k candidates with the highest inner product for every query.

    Both tables hold id (long) and vector (array of longs). Queries come in blocks of
    bounded size, each held by all tasks and scored against every candidate but the one
    of the same id. Global histograms of the scores are refined until they name the kth
    best score; a last pass keeps what reaches it, ties to the smaller id.

    Returns query_id, rank (from 1), vec_id and score; fewer than k rows where there are
    fewer candidates, none for an empty table. Rows with a null id take no part. A vector
    shorter than the others counts as ending in zeros. Of queries that repeat an id, the smallest vector is taken;
    candidates that repeat one count each.
    """
    spark = queries.sparkSession
    queries, candidates = (x.select("id", "vector").where("id is not null and vector is not null") for x in (queries, candidates))
    folder = new_folder(spark, "top-k")
    candidates = written(candidates, "candidates")  # every block of queries reads them several times
    largest = int(candidates.select(F.max(F.aggregate("vector", F.lit(0).cast("long"), lambda a, v: F.greatest(a, F.abs(v))))).first()[0] or 0)
    rows = queries.groupBy("id").agg(F.min("vector").alias("vector")).toLocalIterator()
    while block := list(islice(rows, QUERY_BLOCK)):
        width = max(1, *(len(x.vector) for x in block))
        matrix = np.array([x.vector + [0] * (width - len(x.vector)) for x in block], np.int64)
        _select_block(candidates, largest, np.array([x.id for x in block], np.int64), matrix, k).write.mode("append").parquet(folder)
    schema = "query_id long, rank int, vec_id long, score long"
    spark.createDataFrame([], schema).write.mode("append").parquet(folder)  # a table even without queries
    return spark.read.schema(schema).parquet(folder)
