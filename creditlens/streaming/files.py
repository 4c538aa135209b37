"""Streaming ingest of CSV deliveries landing in a folder, as text files or as a table of their lines."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.sources import csv_delivery, store
from creditlens.streaming.state import BatchRows, batch_limit, run_until_caught_up

INGEST_SCHEMA = (
    "file_name string, id string, loan_amnt decimal(18,2), funded_amnt decimal(18,2), grade string, "
    "loan_status string, int_rate string, issue_d string, addr_state string, dti string, "
    "fico_range_low int, total_pymnt decimal(24,8), recoveries decimal(24,8)"
)


LINE_SCHEMA = "file_name string, line_no long, line string"


def stream_file_ingest(spark: SparkSession, landing: str, root: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Ingest delivery files as they arrive in ``landing``, each exactly once.

    Each micro-batch holds whole new files (the file source never splits a file across
    batches); its lines are numbered, assembled into records, bound to each file's own
    header and appended to the typed loan table.  Returns the table.
    """
    stream = csv_delivery.tagged_lines(
        spark.readStream.options(**batch_limit(files_per_batch)).text(landing)
    )
    return _ingest(stream, csv_delivery.number_lines, root, checkpoint)


def land_lines(lines: DataFrame, landing: str) -> None:
    """Add whole deliveries (file_name, line_no, line) to the folder that ``stream_line_ingest`` reads.

    Rows are range-partitioned, so a delivery of any size is written by many tasks. They are written beside the folder
    and moved into it in one step once all of them are there, so a stream never sees half a delivery.
    """
    rows = lines.select("file_name", F.col("line_no").cast("long").alias("line_no"), "line")
    name = f"landed-{uuid4().hex}"
    rows.repartitionByRange("file_name", "line_no").write.parquet(f"{landing}-unfinished/{name}")
    store.move_folder(lines.sparkSession, f"{landing}-unfinished/{name}", f"{landing}/{name}")


def stream_line_ingest(spark: SparkSession, landing: str, root: str, checkpoint: str) -> DataFrame:
    """Like ``stream_file_ingest``, for deliveries landed by ``land_lines``, also while others are landing.

    A delivery may be spread over several files of the folder, so everything that has
    landed since the last run makes one micro-batch, which keeps deliveries whole.
    """
    stream = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
    return _ingest(stream, lambda lines: lines, root, checkpoint)


def _ingest(stream: DataFrame, numbered: Callable[[DataFrame], DataFrame], root: str, checkpoint: str) -> DataFrame:
    table = BatchRows(stream.sparkSession, root, INGEST_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(batch_id, csv_delivery.parse_delivery_lines(numbered(batch)))

    run_until_caught_up(stream, handle, checkpoint)
    return table.table()
