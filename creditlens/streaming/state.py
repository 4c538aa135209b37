"""Reading tables as streams, and writing micro-batches so that a repeated one changes nothing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.sources import store
from creditlens.sources.partitions import read_partitions, replace_partitions


# New files of about this size in all make one micro-batch.
BATCH_BYTES = 64 << 30


def batch_limit(files_per_batch: int | None) -> dict[str, int]:
    """Reader options that end a micro-batch: after some files, or by default after BATCH_BYTES."""
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}


class BatchRows:
    """A table to which every micro-batch adds its rows once: a repeated batch replaces its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, f"{schema}, batch_id long"

    def write(self, batch_id: int, rows: DataFrame) -> None:
        replace_partitions(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), self.path, "batch_id")

    def table(self) -> DataFrame:
        return read_partitions(self.spark, self.path, self.schema, "batch_id").drop("batch_id")


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                        name: str | None = None) -> None:
    """Process everything available now through ``handler`` and stop (restartable)."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def table_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet folder read as a stream of arriving files.

    A single-file table is streamed as its folder filtered to that file's name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).options(**batch_limit(files_per_batch))
    if store.is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)

