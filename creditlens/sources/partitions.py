"""Parquet tables of which a batch only touches the partitions that its rows name.

Rows are added or replaced with Spark's own partitioned writes. Every step can be repeated after a
stop: rows that are there already are not added again, and replacing a partition by the same
rows changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.sources import store

PART = "key_part"


def named_partitions(rows: DataFrame, partition: str) -> list:
    """Distinct values of the partition column: few, whatever the number of rows."""
    return [x[0] for x in rows.select(partition).distinct().collect()]


def read_partitions(spark: SparkSession, path: str, schema: str, partition: str, values: list | None = None) -> DataFrame:
    """The table's rows in the given partitions (default: all), none before the first write; other folders are not read."""
    if not store.exists(spark, path):
        return spark.createDataFrame([], schema)
    table = spark.read.schema(schema).parquet(path)
    return table if values is None else table.where(F.col(partition).isin(values))


def replace_partitions(rows: DataFrame, path: str, partition: str, grouped: bool = False) -> None:
    """Make ``rows`` the whole content of the partitions they name; all others stay. Large partitions are written by several tasks.

    ``grouped``: the rows of a partition stand together already, or all are of one, so they are written without another shuffle.
    """
    rows = rows if grouped else rows.hint("rebalance", F.col(partition))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


def append_new(rows: DataFrame, path: str, schema: str, partition: str, key: list[str], values: list) -> None:
    """Add the rows whose key the table doesn't hold yet, one for each key.

    Rows of equal key must name the same partition, so that only the partitions in ``values``, those that ``rows``
    name, are looked through: no set of all keys is ever held.
    """
    columns = [partition, *key]
    held = read_partitions(rows.sparkSession, path, schema, partition, values).select(*columns)
    fresh = rows.dropDuplicates(columns).join(held, columns, "left_anti")
    fresh.hint("rebalance", F.col(partition)).write.mode("append").partitionBy(partition).parquet(path)


class KeyedTable:
    """One row per key, kept in partitions by the key's hash.

    ``parts``, the number of partitions, is fixed when the table is first written; the default is the session's
    ``spark.sql.shuffle.partitions``. Rows are dealt to them as a shuffle by key deals rows to its tasks, so with that
    default the tasks that combine a merge's rows hold whole partitions and write them without another shuffle.
    Merges must not run at the same time.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str, parts: int | None = None):
        self.spark, self.root, self.key = spark, root, key
        self.schema = f"{schema}, {PART} int"
        self._wanted = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._settled = False

    def _layout(self) -> tuple[str, int]:
        """Hash function and number of the partitions. A number alone is from tables first written with xxhash64."""
        kept = store.read_text(self.spark, f"{self.root}/parts")
        if kept is None:
            kept = f"hash {self._wanted}"
            store.write_text(self.spark, f"{self.root}/parts", kept)
        name, _, parts = kept.rpartition(" ")
        return name or "xxhash64", int(parts)

    def part(self) -> F.Column:
        """Partition of a row."""
        name, parts = self._layout()
        return F.pmod(F.call_function(name, F.col(self.key)), F.lit(parts)).cast("int")

    def _grouped_by_shuffle(self) -> bool:
        """Whether a shuffle by key leaves every partition's rows in one task."""
        tasks = self.spark.conf.get("spark.sql.shuffle.partitions")
        tasks = self.spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) or tasks
        return self._layout() == ("hash", int(tasks))

    def _replace(self) -> None:
        merged = self.spark.read.schema(self.schema).parquet(f"{self.root}/merged")
        replace_partitions(merged, f"{self.root}/table", PART, grouped=True)

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], touched: list | None = None) -> None:
        """Combine ``rows`` with the stored rows of their partitions into one row per key again.

        ``rows`` may repeat keys; ``combine`` groups by the key. ``touched``: the partitions of ``rows``, where they
        are known already; else ``rows`` are computed once more to find them.
        The merged partitions are written whole beside the table before they replace the old ones. If a run stops
        while they do, the next one replaces them again first, so nothing is lost.
        """
        if not self._settled and store.is_complete(self.spark, f"{self.root}/merged"):
            self._replace()
        self._settled = True
        if touched is None:
            touched = named_partitions(rows.withColumn(PART, self.part()), PART)
        if touched:
            held = read_partitions(self.spark, f"{self.root}/table", self.schema, PART, touched)
            merged = combine(rows.unionByName(held.drop(PART))).withColumn(PART, self.part())
            merged = merged if self._grouped_by_shuffle() else merged.hint("rebalance", F.col(PART))
            store.replace_table(merged, f"{self.root}/merged", partition_by=PART)
            self._replace()

    def read(self) -> DataFrame:
        return read_partitions(self.spark, f"{self.root}/table", self.schema, PART).drop(PART)
