"""Streaming jobs over the servicing feed.

Redelivered events are exact copies, so a copy was received, and happened, on the same day as
the first one. Each job keeps its events in a table partitioned by the period of such a day and compares a
micro-batch only with the periods that its events name: copies are dropped however late they come,
and no job holds the ids of all events. A micro-batch that is repeated after a stop finds
its events there and adds nothing; results per day are counted again from the period's events.
Periods are months (``PERIOD``); a feed with very many events a day is better off with days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions import exact, parsing, rules
from creditlens.operators import events as ev
from creditlens.plans.feed import HOUR_MICROS
from creditlens.sources.partitions import KeyedTable, append_new, named_partitions, read_partitions, replace_partitions
from creditlens.streaming.state import run_until_caught_up, schema_ddl, table_stream


PERIOD = "month"  # or week, day: fixed once a table is there


def _period(day: Column) -> Column:
    return F.date_trunc(PERIOD, day).cast("date").alias("period")


def stream_feed_dedup(spark: SparkSession, source: str, root: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the feed into an event table holding each event_id exactly once."""
    columns = spark.read.parquet(source).columns
    schema = f"{schema_ddl(spark.read.parquet(source))}, period date"

    def handle(batch: DataFrame, _: int) -> None:
        rows = batch.select("*", _period(parsing.utc_date("received_at")))
        if periods := named_partitions(rows, "period"):
            append_new(rows, root, schema, "period", ["event_id"], periods)

    run_until_caught_up(table_stream(spark, source, files_per_batch), handle, checkpoint)
    return read_partitions(spark, root, schema, "period").select(*columns)


def stream_status_upsert(spark: SparkSession, source: str, root: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """A live table of each loan's latest status, upserted per micro-batch.

    The merge keeps, per loan, the event with the greatest (event_time, event_id), so a
    late event older than the current one never replaces it, and a redelivered event or
    repeated micro-batch changes nothing.
    """
    nothing = ev.latest_per_loan(spark.read.parquet(source).limit(0))
    table = KeyedTable(spark, f"{root}/status", schema_ddl(nothing), "loan_id")

    def handle(batch: DataFrame, _: int) -> None:
        table.merge(ev.usable(batch).select(*nothing.columns), ev.latest_per_loan)  # copies don't change a maximum

    run_until_caught_up(table_stream(spark, source, files_per_batch), handle, checkpoint)
    return table.read()


def _daily(spark: SparkSession, source: str, root: str, checkpoint: str, files_per_batch: int | None, day: str,
           events: Callable[[DataFrame], DataFrame], event_schema: str, totals: list[Column], total_schema: str) -> DataFrame:
    """Totals per ``day`` over distinct events, refreshed for the periods that each micro-batch names."""
    event_schema, total_schema = (f"{x}, {day} date, period date" for x in (f"event_id long, {event_schema}", total_schema))

    def handle(batch: DataFrame, _: int) -> None:
        rows = events(batch).select("*", _period(F.col(day)))
        if periods := named_partitions(rows, "period"):
            append_new(rows, f"{root}/events", event_schema, "period", ["event_id"], periods)
            whole = read_partitions(spark, f"{root}/events", event_schema, "period", periods)
            replace_partitions(whole.groupBy("period", day).agg(*totals), f"{root}/days", "period")

    run_until_caught_up(table_stream(spark, source, files_per_batch), handle, checkpoint)
    return read_partitions(spark, f"{root}/days", total_schema, "period")


def stream_daily_chargeoffs(spark: SparkSession, source: str, root: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming count of charge-off events and loans per UTC event day.

    Late events (up to any delay) still count in their own day.
    """
    def events(batch: DataFrame) -> DataFrame:
        found = ev.usable(batch).where(rules.charge_off_filter("loan_status"))
        return found.select("event_id", "loan_id", parsing.utc_date("event_time").alias("event_day"))

    totals = [F.count("*").alias("chargeoff_events"), F.count_distinct("loan_id").alias("loans")]
    days = _daily(spark, source, root, checkpoint, files_per_batch, "event_day", events, "loan_id string", totals, "chargeoff_events long, loans long")
    return days.select("event_day", "chargeoff_events", "loans").orderBy("event_day")


def stream_late_arrivals(spark: SparkSession, source: str, root: str, checkpoint: str,
                         files_per_batch: int | None = None, max_delay_hours: float = 24) -> DataFrame:
    """Streaming monitor of feed lateness per UTC receive day.

    Per day: distinct events received, those over ``max_delay_hours`` late, and the largest delay.
    """
    def events(batch: DataFrame) -> DataFrame:
        delay = ev.micros_between("event_time", "received_at")
        return batch.select("event_id", delay.alias("delay_us"), parsing.utc_date("received_at").alias("received_day"))

    late = F.count_if(F.col("delay_us") > int(max_delay_hours * HOUR_MICROS))
    totals = [F.count("*").alias("events"), late.alias("late_events"), F.max("delay_us").alias("max_delay_us")]
    schema = "events long, late_events long, max_delay_us long"
    days = _daily(spark, source, root, checkpoint, files_per_batch, "received_day", events, "delay_us long", totals, schema)
    hours = exact.rounded(F.col("max_delay_us"), F.lit(HOUR_MICROS)).alias("max_delay_hours")
    return days.select("received_day", "events", "late_events", hours).orderBy("received_day")
