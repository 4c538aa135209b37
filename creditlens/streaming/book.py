"""Streaming jobs over arriving loan records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.plans import clean as clean_plan
from creditlens.plans import reports
from creditlens.sources import store
from creditlens.streaming.state import BatchRows, run_until_caught_up, schema_ddl, table_stream


def stream_book_clean(spark: SparkSession, source: str, target: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Clean raw loan records as they land and append them to the clean table.

    Uses Spark's file sink, whose commit log makes the output exactly-once: a restart
    from the checkpoint neither drops nor repeats a record.  Returns the clean table.
    """
    stream = clean_plan.clean_loans(table_stream(spark, source, files_per_batch))
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return store.read_table(spark, target)


def stream_grade_benchmark(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Keep the grade benchmark current while loan records arrive.

    Per-grade totals (rows, charge-offs, sums and counts for the means) are the state: each
    micro-batch adds its own, a few rows, once.  Returns the report from the
    totals after everything available has been processed.
    """
    def totals(records: DataFrame) -> DataFrame:
        return reports.grade_totals(clean_plan.clean_loans(records))

    state = BatchRows(spark, state_dir, schema_ddl(totals(spark.read.parquet(source))))
    run_until_caught_up(table_stream(spark, source, files_per_batch), lambda batch, i: state.write(i, totals(batch).coalesce(1)), checkpoint)
    kept = state.table()
    sums = [F.sum(c).alias(c) for c in kept.columns if c != "grade"]
    return reports.grade_benchmark_from_totals(kept.groupBy("grade").agg(*sums))
