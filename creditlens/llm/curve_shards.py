"""Shards cut from a Hilbert curve through several metadata columns.

Rows near each other on the curve are alike in every chosen column at once, so a run of
the curve has narrow value ranges in all of them, and a reader that filters on any of the
columns can skip most files by their statistics.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from creditlens.llm.workspace import with_position, written


def hilbert_index(axes: list[np.ndarray], bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points with ``bits``-bit coordinates, after Skilling (2004)."""
    x = [np.array(a, np.int64) for a in axes]
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            turn = (x[i] & high) > 0
            swap = np.where(turn, 0, (x[0] ^ x[i]) & low)
            x[0] = x[0] ^ np.where(turn, low, swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] & (1 << level)) > 0, (1 << level) - 1, 0)
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for a in x:
            index = index << 1 | ((a ^ flips) >> level & 1)
    return index


def _number(df: DataFrame, name: str) -> Column:
    """A number, date or time column as a number that keeps its order."""
    if isinstance(df.schema[name].dataType, NumericType):
        return F.col(name).cast("double")
    return F.unix_micros(F.col(name).cast("timestamp")).cast("double")


def _text_cuts(df: DataFrame, name: str, steps: int) -> list[bytes]:
    """The whole texts at which a column is cut into at most ``steps`` steps of about equal row counts, in order.

    Distinct values are counted and summed up in their order over range partitions; only
    the cuts reach the driver.
    """
    texts = df.select(F.encode(name, "UTF-8").alias("text")).where("text is not null")
    counts = texts.groupBy("text").agg(F.count("*").alias("n")).repartitionByRange("text")
    counts = written(counts.select("text", "n", F.spark_partition_id().alias("part")), "distinct-texts")
    # One row per partition: bounded by the number of partitions, whatever the data.
    bases = counts.groupBy("part").agg(F.sum("n").alias("rows")).select(
        "part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("base"), F.sum("rows").over(Window.partitionBy()).alias("total")
    )
    upto = F.col("base") + F.sum("n").over(Window.partitionBy("part").orderBy("text"))
    summed = counts.join(F.broadcast(bases), "part").withColumn("upto", upto)
    passed = F.expr(f"least({steps - 1}, upto * {steps} div total) > (upto - n) * {steps} div total")
    return sorted(bytes(x.text) for x in summed.where(passed).select("text").collect())


def curve_index(df: DataFrame, columns: list[str], bits: int = 6) -> Column:
    """Hilbert index of each row over its quantised columns (numbers, texts, dates or times; nulls lowest).

    Every column is cut at quantiles into at most 2**bits steps. Aggregations find the
    cuts, and only they reach the driver. Texts are compared whole, byte by byte.
    """
    texts = {x: _text_cuts(df, x, 2**bits) for x in columns if isinstance(df.schema[x].dataType, StringType)}
    keys = {x: F.encode(x, "UTF-8") if x in texts else _number(df, x) for x in columns}
    shares = [i / 2**bits for i in range(1, 2**bits)]
    numbers = [x for x in columns if x not in texts]
    found = df.agg(*(F.percentile_approx(keys[x], shares, 10_000) for x in numbers)).first() if numbers else ()
    cuts = texts | {x: np.unique(np.array(y or [], float)) for x, y in zip(numbers, found)}
    cuts = [cuts[x] for x in columns]

    def steps(cut: list[bytes] | np.ndarray, values: pa.Array) -> np.ndarray:
        if isinstance(cut, np.ndarray):
            return np.searchsorted(cut, values.fill_null(-np.inf).to_numpy(zero_copy_only=False), "right")
        coded = values.dictionary_encode()
        places = np.array([*(bisect_right(cut, x) for x in coded.dictionary.to_pylist()), 0])  # the last is for nulls
        return places[coded.indices.fill_null(-1).to_numpy(zero_copy_only=False)]

    @F.arrow_udf("long")
    def index(*values: pa.Array) -> pa.Array:
        return pa.array(hilbert_index([steps(c, x) for c, x in zip(cuts, values)], bits))

    return index(*keys.values())


def shard_by_curve(df: DataFrame, columns: list[str], shards: int) -> DataFrame:
    """``df`` with shard (0 to ``shards`` - 1) and slot (place there, from 0), along the curve through ``columns``.

    Shards are consecutive runs of the curve whose row counts differ by one at most. The
    rows are sorted once and written to the shared folder; values repeated in very many rows
    are split like any others. ``shard`` and ``slot`` replace columns of those names.
    """
    rows = df.drop("shard", "slot").withColumn("curve_index", curve_index(df, columns))
    placed = with_position(rows, "curve_index", name="curve_position")
    total = placed.count()
    shard = F.expr(f"int(curve_position * {shards} div {max(total, 1)})")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).withColumn("slot", F.col("curve_position") - first).drop("curve_index", "curve_position")


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Save sharded rows as Parquet in the new ``folder``, one subfolder per shard, each file's rows in slot order.

    ``shard_by_curve`` returns rows in runs of the curve already, so they are not shuffled again.
    """
    sharded.sortWithinPartitions("shard", "slot").write.option("compression", "zstd").partitionBy("shard").parquet(folder)
