"""Intermediate tables in the cluster's shared folder, and exact global row positions."""

from __future__ import annotations

from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.sources import store


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name not used before, below the shared folder."""
    return f"{store.shared_dir(spark)}/{store.NAMESPACE}/llm/{purpose}-{uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, written to a new shared table and read from there.

    A lost executor costs a re-read of the files, never a second pass over the texts.
    """
    return store.stored(df, new_folder(df.sparkSession, purpose))


def with_position(df: DataFrame, *order: str | Column, name: str = "position") -> DataFrame:
    """Add each row's place (from 0, no gaps) in the order of the given columns.

    Rows are range-partitioned and sorted, so no task sees more than its range; one row
    count per partition gives every partition its base. Rows equal in all order columns
    follow in the order of their hash, so that many of them still spread over ranges.
    ``df`` is read twice (once to choose the ranges).
    """
    order = (*order, F.xxhash64(*df.columns))
    rows = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = written(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(F.struct(*df.columns).alias("row"), F.spark_partition_id().alias("part"), rows.alias("place")),
        "ordered",
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = placed.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")
    )
    # One row per partition: bounded by the number of partitions, whatever the data.
    return placed.join(F.broadcast(bases), "part").select("row.*", (F.col("base") + F.col("place")).alias(name))


def shared_file(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI and the path within it; its folder is made if absent."""
    system, inner = FileSystem.from_uri(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    return system, inner


def one_task_each(files: DataFrame) -> DataFrame:
    """A small table that names files, dealt out so that every task gets about one of them."""
    return files.repartition(max(1, files.count()))
