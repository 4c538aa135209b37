"""Event-stream building blocks for the servicing status feed.

* Redeliveries are exact copies with the same ``event_id``; ``dropDuplicates`` on the
  id aggregates map-side first, so copies fold before the shuffle.
* "Latest event per loan" is a ``max`` over a struct led by (event_time, event_id): an
  ordinary aggregate with partial aggregation, so a loan with a huge history costs one
  subtotal per task instead of one task holding all its events.
* Consecutive-event logic (intervals, transitions) needs each loan's events in order.
  Events are range-partitioned by loan and event order, so a loan with very many events
  spans several ranges; the neighbour across each range edge comes from a table with one
  row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import rules
from creditlens.sources import store


def dedup_events(feed: DataFrame) -> DataFrame:
    """One row per ``event_id``; copies are identical, so any copy will do."""
    return feed.dropDuplicates(["event_id"])


def usable(feed: DataFrame) -> DataFrame:
    """Events that name a loan and a status, copies included."""
    return feed.where(F.col("loan_id").isNotNull() & F.col("loan_status").isNotNull())


def usable_events(feed: DataFrame) -> DataFrame:
    """Deduplicated events that name a loan and a status.

    Copies of an event are identical rows, so filtering before the deduplication gives
    the same events; it lets the scan push the filter down and shrinks the shuffle.
    """
    return dedup_events(usable(feed))


def event_order() -> list[Column]:
    return [F.col("event_time"), F.col("event_id")]


def latest_per_loan(events: DataFrame, columns=("loan_status", "total_pymnt", "recoveries")) -> DataFrame:
    """The latest event (greatest event_time, then event_id) of every loan_id."""
    packed = F.struct(*event_order(), *[F.col(c) for c in columns])
    g = events.groupBy("loan_id").agg(F.max(packed).alias("last"))
    return g.select("loan_id", *[F.col(f"last.{c}").alias(c) for c in columns], "last.event_id", "last.event_time")


def neighbour(events: DataFrame, column: str, step: int, alias: str) -> DataFrame:
    """Every event once, with ``alias``: ``column`` of the loan's next (``step`` = 1) or previous
    (``step`` = -1) event in (event_time, event_id) order; null where there is none.

    Returns event_id, loan_id, event_time, loan_status and ``alias``. The events are put in
    order over range partitions and written once, when this is called. Copies of an event are
    equal in all sort columns, so they share a range and all but one are dropped there.
    """
    if step not in (1, -1):
        raise ValueError("step must be 1 or -1")
    shift = F.lead if step == 1 else F.lag
    rows = events.select("event_id", "loan_id", "event_time", "loan_status")
    ranged = store.checkpointed(
        rows.repartitionByRange("loan_id", *event_order()).withColumn("_range", F.spark_partition_id())
    )
    within = Window.partitionBy("loan_id", "_range").orderBy(*event_order())
    copy = F.coalesce(F.lag("event_id").over(within) == F.col("event_id"), F.lit(False))
    once = ranged.withColumn("_copy", copy).where(~F.col("_copy"))
    near = once.withColumn("_near", shift(F.struct(F.col(column).alias("value"))).over(within))
    # What a range needs from the others is the first (or last) event of the one beside it:
    # one row per range, which is also what bounds the broadcast.
    edge = F.struct("loan_id", *event_order(), F.col(column).alias("value"))
    edges = ranged.groupBy("_range").agg((F.min if step == 1 else F.max)(edge).alias("_edge"))
    edges = edges.select("_range", shift("_edge").over(Window.orderBy("_range")).alias("_beside"))
    across = F.when(F.col("_beside.loan_id") == F.col("loan_id"), F.col("_beside.value"))
    value = F.when(F.col("_near").isNotNull(), F.col("_near.value")).otherwise(across)
    return near.join(F.broadcast(edges), "_range").select(*rows.columns, value.alias(alias))


def with_next_time(events: DataFrame) -> DataFrame:
    """Add ``next_time``: the event_time of the loan's next later event (null for the latest)."""
    return neighbour(usable(events), "event_time", 1, "next_time")


def with_previous_status(events: DataFrame) -> DataFrame:
    """Add ``prev_status``: the status of the loan's previous event (null for the first)."""
    return neighbour(usable(events), "loan_status", -1, "prev_status")


def charge_off_events(feed: DataFrame) -> DataFrame:
    return dedup_events(usable(feed).where(rules.charge_off_filter("loan_status")))


def micros_between(start: str, end: str) -> Column:
    return F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))
