"""Near duplicates by SimHash fingerprints, linked through BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.components import connected
from creditlens.llm.encoding import runs
from creditlens.llm.workspace import written

SEED = 42
# Shingles hashed at a time, and pairs of a fingerprint and a tree node compared at a time.
SHINGLES, PAIRS = 1 << 17, 1 << 22


def fingerprint(text: bytes, size: int) -> int:
    """64-bit SimHash of the text's word shingles; 0 without words.

    A-Z are lower-cased and words lie between ASCII white space. A bit is set when more
    than half of the shingles (repeats count) have it set in their XXH64.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    total = max(1, len(words) - size + 1) if words else 0
    ones = np.zeros(64, np.int64)
    for start in range(0, total, SHINGLES):
        part = words[start : min(start + SHINGLES, total) + size - 1]
        found = map(b" ".join, zip(*(part[i:] for i in range(size)))) if len(words) > size else [b" ".join(words)]
        hashes = np.array([xxh64_intdigest(x, SEED) for x in found], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(text: str | Column, size: int) -> Column:
    """SimHash of a text column as a long; a null text has no words."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        found = [fingerprint(x, size) for run in runs(pc.fill_null(texts, "")) for x in run.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return hashed(text)


def _plant(values: np.ndarray, tree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """BK-trees over distinct values, all grown level by level at once.

    Values of one tree stand together. Returns the root of each value's tree, and for
    every node its child at each Hamming distance (-1: none).
    """
    first = np.append(True, np.diff(tree) > 0)[: len(tree)]
    roots = np.flatnonzero(first)[np.cumsum(first) - 1]
    children = np.full((len(values), 65), -1, np.int32)
    waiting = np.flatnonzero(~first)
    node = roots[waiting]
    while len(waiting):
        distance = np.bitwise_count(values[waiting] ^ values[node]).astype(np.int64)
        order = np.argsort(node * 65 + distance, kind="stable")
        waiting, node, distance = waiting[order], node[order], distance[order]
        first = np.append(True, np.diff(node * 65 + distance) > 0)
        children[node[first], distance[first]] = waiting[first]
        node = children[node, distance].astype(np.int64)
        waiting, node = waiting[~first], node[~first]
    return roots, children


def _join_sets(head: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Put a[i] and b[i] into one set, for every i; ``head`` points to each member's lowest."""
    while True:
        x, y = head[a], head[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(head, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (shorter := head[head]).tobytes() != head.tobytes():
            head[:] = shorter


def near_sets(values: np.ndarray, tree: np.ndarray, radius: int) -> np.ndarray:
    """For every value, the place of the first one it is linked to within its tree.

    Each value searches its own tree, following only edges whose distance differs from
    the node's own by at most the radius: no other subtree can hold a match.
    """
    head = np.arange(len(values))
    if not len(values):
        return head
    roots, children = _plant(values, tree)
    sizes = np.bincount(tree)[tree].astype(np.int64)
    run = np.cumsum(sizes) // PAIRS
    for queries in np.split(head.copy(), np.flatnonzero(np.diff(run)) + 1):
        node = roots[queries]
        while len(queries):
            distance = np.bitwise_count(values[queries] ^ values[node]).astype(np.int64)
            hit = distance <= radius
            _join_sets(head, queries[hit], node[hit])
            step = distance[:, None] + np.arange(-radius, radius + 1)
            below = np.where((step > 0) & (step <= 64), children[node[:, None], np.clip(step, 0, 64)], -1)
            row, column = np.nonzero(below >= 0)
            queries, node = queries[row], below[row, column].astype(np.int64)
    return head


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Edges a, b that connect all distinct fingerprints (column ``fingerprint``) within ``distance`` bits.

    The 64 bits are cut into distance + 4 blocks. Two fingerprints that differ in at most
    ``distance`` bits agree on at least 4 whole blocks, so they meet in the shard of those
    4; each shard has its own BK-tree. A shard holds distinct values that differ only in
    the other blocks' bits, so its size has a bound whatever the data. A shard of n linked
    fingerprints gives at most n - 1 edges, not all its pairs.
    """
    cuts = np.linspace(0, 64, distance + 5).astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(cuts, cuts[1:])]
    masks = np.array([sum(x) for x in combinations(blocks, 4)], np.uint64).view(np.int64).tolist()
    shards = F.array(*(F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(x)).alias("bits")) for i, x in enumerate(masks)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            values = lists.flatten().to_numpy().view(np.uint64)
            tree = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            other = values[near_sets(values, tree, distance)]
            linked = values != other
            yield pa.RecordBatch.from_arrays([pa.array(x[linked].view(np.int64)) for x in (values, other)], names=["a", "b"])

    return (
        prints.select("fingerprint", F.explode(shards).alias("shard"))
        .groupBy("shard")
        .agg(F.collect_list("fingerprint").alias("found"))
        .where(F.size("found") > 1)
        .select("found")
        .mapInArrow(search, "a long, b long")
    )


def _rooted(classes: DataFrame, distance: int) -> DataFrame:
    """Distinct fingerprints with the ``root`` of their group, a fingerprint too."""
    linked = connected(links(classes, distance)).withColumnRenamed("node", "fingerprint")
    return classes.join(linked, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Fingerprint and duplicate group of every document (doc_id, text; other columns are ignored).

    Documents whose SimHash fingerprints differ in at most ``distance`` bits are linked.
    Returns doc_id, fingerprint (long) and component_id, the smallest doc_id reachable
    over links, one row per input row. Texts without words, null ones too, have fingerprint
    0 and are linked like any other. A null doc_id never names a group; a group without
    any other id has a null component_id.
    """
    prints = written(docs.select("doc_id", fingerprints("text", shingle).alias("fingerprint")), "fingerprints")
    groups = _rooted(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), distance)
    named = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(groups.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with exactly one row left of each near-duplicate group, the one with the smallest doc_id.

    Rows that share this doc_id, or groups without any, keep one row too: rows are told apart
    by a number of their own, which is written with them.
    """
    rows = written(
        docs.select(
            F.struct(*docs.columns).alias("doc"), fingerprints("text", shingle).alias("fingerprint"), F.monotonically_increasing_id().alias("row")
        ),
        "numbered",
    )
    best = F.min(F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row"))
    groups = _rooted(rows.groupBy("fingerprint").agg(best.alias("first")), distance)
    kept = groups.groupBy("root").agg(F.min("first").alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")
