"""The tree of openings that conversations share, encoded as balanced parentheses shard by shard."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.encoding import ragged_take
from creditlens.llm.workspace import written

# Parentheses whose lowest excess is kept, and conversation ids in one row of a node that several shards share.
BLOCK, IDS = 256, 1000
NODE = (
    "key binary, parent_key binary, shard int, place int, conv_id long, depth long, parent_conv_id long,"
    " n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
)


class Parentheses:
    """A balanced sequence (True opens) with the excess at every place and its minimum in every block."""

    def __init__(self, opens: np.ndarray):
        self.opens = opens
        self.excess = np.cumsum(np.where(opens, 1, -1))
        padded = np.append(self.excess, np.full(-len(opens) % BLOCK, len(opens) + 1))
        self.rows = padded.reshape(-1, BLOCK)
        self.lowest = self.rows.min(axis=1)

    def _first_below(self, rows: np.ndarray, start: np.ndarray, level: np.ndarray) -> np.ndarray:
        """Place in each row of the first value of at most ``level`` from ``start`` on, BLOCK if there is none."""
        low = (rows <= level[:, None]) & (np.arange(BLOCK) >= start[:, None])
        return np.where(low.any(axis=1), low.argmax(axis=1), BLOCK)

    def find_close(self, opened: np.ndarray) -> np.ndarray:
        """The parenthesis that closes each of the given ones: the next place with an excess one lower."""
        closed = np.empty_like(opened)
        for first in range(0, len(opened), 4096):  # bounds the rows compared at a time
            place = opened[first : first + 4096]
            level, block = self.excess[place] - 1, place // BLOCK
            within = self._first_below(self.rows[block], place % BLOCK, level)
            far = np.flatnonzero(within == BLOCK)
            seek = far
            while len(seek):  # whole blocks that stay above the level are passed over
                block[seek] += 1
                seek = seek[self.lowest[block[seek]] > level[seek]]
            within[far] = self._first_below(self.rows[block[far]], np.zeros(len(far), np.int64), level[far])
            closed[first : first + 4096] = block * BLOCK + within
        return closed


def _shared(path: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Number of turns that each path begins with in common with the one before it (the first: none)."""
    owner = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(path)) - start[owner]
    before = np.maximum(owner - 1, 0)
    same = (owner > 0) & (place < length[before])
    same[same] = (path[same] == path[(start[before] + place)[same]]).all(axis=1)
    shared = length.copy()
    np.minimum.at(shared, owner[~same], place[~same])
    return shared


def _digest(ids: np.ndarray) -> str:
    return sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def shard_nodes(shard: int, ids: np.ndarray, path: np.ndarray, length: np.ndarray, size: np.ndarray, before: int, after: int) -> Iterator[dict]:
    """Columns of NODE for one shard: conversations in the order of their paths, then of their ids.

    ``path`` has two numbers for each turn of all conversations, ``size`` its characters. ``before`` and ``after``
    are the turns that the first and last conversation begin with in common with the neighbouring shards
    (-1: no neighbour). Nodes that lie in several shards get a key, and only this shard's share of every sum.
    """
    start = np.cumsum(length) - length
    shared = _shared(path, start, length)
    # The root opens first; each conversation closes what it doesn't share with the one before and opens its own turns.
    closes = np.append(length[:-1] - shared[1:], length[-1] + 1)
    opens = length - shared
    opens[0] += 1
    tree = Parentheses(np.repeat(np.tile([True, False], len(ids)), np.stack([opens, closes], axis=1).ravel()))
    place = np.flatnonzero(tree.opens)
    close = tree.find_close(place)
    stop = np.searchsorted(place, close)  # the first node after each subtree
    node = np.arange(len(place))
    own = opens.copy()
    own[0] -= 1
    turn = ragged_take(np.arange(len(path)), start + shared, own)  # the first occurrence of every node but the root
    depth = np.append(0, turn - np.repeat(start, own) + 1)
    width = np.append(0, size[turn])
    # Conversations under a node: from the one that opens it to the last before it closes.
    first = np.append(0, np.repeat(np.arange(len(ids)), own))
    last = np.searchsorted(np.cumsum(opens + closes) - closes, close, "right")
    n_convs = last - first
    smallest = np.minimum.reduceat(np.append(ids, np.iinfo(np.int64).max), np.stack([first, last], axis=1).ravel())[::2]

    on_first, on_last = first == 0, last == len(ids)
    old = on_first & (depth <= before)  # opened by an earlier shard
    spine = old | (on_last & (depth <= after))
    order = np.argsort(depth * len(node) + node)
    above = order[np.searchsorted((depth * len(node) + node)[order], (depth - 1) * len(node) + node) - 1]
    above[0] = 0
    children = np.bincount(above[1:][~old[1:]], minlength=len(node))
    # A leaf opens and closes at once; one that the next shard goes on with is counted there.
    pairs = np.append(tree.opens[:-1] & ~tree.opens[1:], False)
    if after >= length[-1]:
        pairs[place[-1]] = False
    rank = np.append(0, np.cumsum(pairs))
    worth = np.append(0, np.cumsum((n_convs - ~old) * width))

    held = np.cumsum(opens) - 1  # the node where each conversation ends
    ends_start, ends_stop = np.searchsorted(held, node), np.searchsorted(held, node, "right")
    whole = np.flatnonzero(~spine)
    digests = [_digest(ids[a:b]) for a, b in zip(ends_start[whole].tolist(), ends_stop[whole].tolist())]
    keys: dict[int, bytes] = {}
    for i in np.flatnonzero(spine).tolist():
        begin = start[first[i]]
        keys[i] = sha256(path[begin : begin + depth[i]].tobytes()).digest()

    def columns(rows: np.ndarray, part: int, texts: list[str]) -> dict:
        once = 0 if part else 1  # later rows of a node only bring more ids
        parents = above[rows].tolist()
        local = np.array([p in keys or not i for i, p in zip(rows.tolist(), parents)], bool)
        return {
            "key": [keys.get(i) for i in rows.tolist()],
            "parent_key": [keys.get(p) if i else None for i, p in zip(rows.tolist(), parents)],
            "shard": np.full(len(rows), shard, np.int32),
            "place": np.full(len(rows), part, np.int32),
            "conv_id": smallest[rows],
            "depth": depth[rows],
            "parent_conv_id": pa.array(smallest[above[rows]], mask=local),
            "n_convs": n_convs[rows] * once,
            "n_children": children[rows] * once,
            "n_leaves": (rank[close[rows]] - rank[place[rows]]) * once,
            "saved_tokens": (worth[stop[rows]] - worth[rows]) * once,
            "ends": texts,
        }

    yield columns(whole, 0, digests)
    rows, part = np.flatnonzero(spine), 0
    while len(rows):
        begin = ends_start[rows] + part * IDS
        yield columns(rows, part, [",".join(map(str, ids[a : min(a + IDS, b)].tolist())) for a, b in zip(begin.tolist(), ends_stop[rows].tolist())])
        part += 1
        rows = rows[ends_start[rows] + part * IDS < ends_stop[rows]]


def _merged(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each node from its rows in all shards, which follow each other; the ids pass through the digest one row at a time."""
    names = ["key", "parent_key", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    held = None

    def finished() -> pa.RecordBatch:
        held["ends"] = digest.hexdigest()
        kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 6, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([held[x]], kind) for x, kind in zip(names, kinds)], names=names)

    for batch in rows:
        for row in batch.to_pylist():
            if held is None or held["key"] != row["key"]:
                if held:
                    yield finished()
                held, digest, comma = row, sha256(), ""
            else:
                held["conv_id"] = min(held["conv_id"], row["conv_id"])
                for x in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    held[x] += row[x]
            if row["ends"]:
                digest.update((comma + row["ends"]).encode())
                comma = ","
    if held:
        yield finished()


def _common(a: str, b: str) -> Column:
    """Number of elements that two arrays begin with in common, -1 if one is null."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    first = F.array_position(same, False).cast("int")
    return F.when(F.col(a).isNull() | F.col(b).isNull(), -1).when(first == 0, F.size(same)).otherwise(first - 1)


def shared_openings(turns: DataFrame) -> DataFrame:
    """The tree of all sequences that conversations begin with, one row per node.

    turns: conv_id (long), position, role, text; null roles and texts are empty. A row without a
    position holds no turn and only names its conversation, which may have none. Turns of equal
    position follow by role and text; repeated rows are turns of their own. Rows without a conv_id take no part.

    Each distinct sequence of the first d turns is a node of depth d; the root has none. Returns
    conv_id (the smallest of the conversations that begin so), depth, parent_conv_id (null at the root), n_convs,
    n_children, n_leaves (in the subtree), saved_tokens (characters of last texts that the subtree
    spares by keeping each once) and ends_sha256, the digest of the ids of the conversations that end
    here, ascending and joined by commas. No conversations give no rows.

    Texts are hashed where they are read. Conversations are sorted by these hashes and cut into shards of
    even size, however many are alike; nodes on the borders of shards are merged by their sums.
    One conversation's hashes, some 30 bytes a turn, stand in one row.
    """
    role, text = (F.coalesce(x, F.lit("")) for x in ("role", "text"))
    whole = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    turn = F.struct("position", role.alias("role"), F.unhex(whole).alias("hash"), F.length(text).alias("size"))
    rows = turns.where("conv_id is not null").select("conv_id", F.when(F.col("position").isNotNull(), turn).alias("turn"))
    paths = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    paths = written(paths.select("conv_id", F.col("turns.hash").alias("path"), F.col("turns.size").alias("size")), "paths")
    sorted_paths = paths.repartitionByRange("path", "conv_id").select("*", F.spark_partition_id().alias("shard"))
    placed = written(sorted_paths, "sorted-paths")

    ends = placed.groupBy("shard").agg(F.min(F.struct("path", "conv_id"))["path"].alias("first"), F.max(F.struct("path", "conv_id"))["path"].alias("last"))
    order = Window.orderBy("shard")  # over one row per shard
    ends = ends.select("shard", "first", "last", F.lag("last").over(order).alias("earlier"), F.lead("first").over(order).alias("later"))
    borders = ends.select("shard", _common("earlier", "first").alias("before"), _common("last", "later").alias("after"))

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by([("conv_id", "ascending")]).combine_chunks()
        lists = table["path"].combine_chunks()
        length = lists.value_lengths().to_numpy().astype(np.int64)
        path = np.frombuffer(b"".join(lists.flatten().to_pylist()), ">u8").reshape(-1, 2)
        keys = [b"".join(x) for x in lists.to_pylist()]
        order = np.array(sorted(range(len(keys)), key=keys.__getitem__))
        start = np.cumsum(length) - length
        taken = ragged_take(np.arange(len(path)), start[order], length[order])
        size = table["size"].combine_chunks().flatten().to_numpy().astype(np.int64)
        one = {x: table[x][0].as_py() for x in ("shard", "before", "after")}
        found = shard_nodes(one["shard"], table["conv_id"].to_numpy()[order], path[taken], length[order], size[taken], one["before"], one["after"])
        return pa.concat_tables(pa.table(x, schema=schema) for x in found)

    kinds = {"binary": pa.binary(), "int": pa.int32(), "long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in NODE.split(","))])
    nodes = written(placed.join(F.broadcast(borders), "shard").groupBy("shard").applyInArrow(build, NODE), "nodes")

    # Only nodes on the first and last path of a shard have keys.
    split = nodes.where("key is not null").repartition("key").sortWithinPartitions("key", "shard", "place")
    merged = written(
        split.mapInArrow(
            _merged,
            "key binary, parent_key binary, conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string",
        ),
        "spines",
    )
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens", F.col("ends").alias("ends_sha256"))
    whole_nodes = nodes.where("key is null")
    under_spines = whole_nodes.where("parent_key is not null").drop("parent_conv_id").unionByName(merged, allowMissingColumns=True)
    rest = [whole_nodes.where("parent_key is null"), under_spines.where("parent_key is not null").join(parents, "parent_key")]
    top = merged.where("parent_key is null").withColumn("parent_conv_id", F.lit(None).cast("long"))
    found = [x.select("conv_id", "depth", "parent_conv_id", *sums) for x in (*rest, top)]
    return found[0].unionAll(found[1]).unionAll(found[2])
