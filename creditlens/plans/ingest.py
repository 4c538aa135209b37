"""Loading the lender's CSV delivery files into the typed loan table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.sources import csv_delivery, store
from creditlens.sources.partitions import read_partitions, replace_partitions
from creditlens.sources.tables import RAW_LOAN_TYPES, REQUIRED_LOAN_COLUMNS


def csv_ingest(lines: DataFrame) -> DataFrame:
    """Typed loan rows of every delivery file, bound to each file's header by name."""
    return csv_delivery.parse_delivery_lines(lines)


def csv_ingest_to_table(lines: DataFrame, target: str) -> DataFrame:
    """Load delivery files into the table at ``target`` (replaced) and return it."""
    return store.stored(csv_ingest(lines), target)


class FileLoad:
    """An append-only loan table fed file by file, each file exactly once.

    Every run parses the files not yet loaded in one distributed job, writes them as a partition of their
    own and then logs them. Only logged partitions count: a run that stops before leaves no visible rows, and
    the next one replaces its partition; a run with nothing new writes nothing. File names are compared
    by joins, however many there are.
    """

    LOG_SCHEMA = "file_name string, records long, load int"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        kinds = ", ".join(f"{name} {RAW_LOAN_TYPES[name]}" for name in REQUIRED_LOAN_COLUMNS)
        self.schema = f"file_name string, {kinds}, load int"

    def _log(self) -> DataFrame:
        return read_partitions(self.spark, f"{self.root}/log", self.LOG_SCHEMA, "load")

    def _last(self) -> int:
        return self._log().agg(F.max("load")).first()[0] or 0

    def table(self) -> DataFrame:
        """All rows of the loaded files."""
        rows = read_partitions(self.spark, f"{self.root}/table", self.schema, "load")
        return rows.where(F.col("load") <= self._last()).drop("load")

    def load(self, lines: DataFrame, max_files: int | None = None) -> int:
        """Load every file of ``lines`` not loaded yet (up to ``max_files``); return how many."""
        pending = lines.select("file_name").distinct().join(self._log(), "file_name", "left_anti")
        pending = store.measured(pending.orderBy("file_name").limit(max_files) if max_files else pending)
        found = pending.count()
        if found:
            number = F.lit(self._last() + 1)
            fresh = csv_ingest(lines.join(pending, "file_name", "left_semi")).withColumn("load", number)
            replace_partitions(fresh, f"{self.root}/table", "load", grouped=True)
            rows = read_partitions(self.spark, f"{self.root}/table", self.schema, "load").where(F.col("load") == number)
            counts = pending.join(rows.groupBy("file_name").agg(F.count("*").alias("records")), "file_name", "left")
            replace_partitions(counts.select("file_name", F.coalesce("records", F.lit(0)).alias("records"), number.alias("load")), f"{self.root}/log", "load")
        return found

    def load_log(self) -> DataFrame:
        """One row per loaded file with the number of rows it added."""
        return self._log().select("file_name", F.col("records").cast("long").alias("records")).orderBy("file_name")
