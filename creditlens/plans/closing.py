"""The month-end close: charge-offs per grade as known when each month ended, and as restated by late events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import exact, parsing, rules
from creditlens.operators import events as ev
from creditlens.plans import sqltext as sq
from creditlens.sources import store
from creditlens.sources.partitions import read_partitions, replace_partitions

CLOSED_SCHEMA = "grade string, loans bigint, charged_off bigint, close_month date"


def _descending(text: str) -> F.Column:
    """A key whose greatest value belongs to the smallest text; null stays lowest."""
    return F.concat(F.translate(F.hex(text), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))


def _standings(book: DataFrame, feed: DataFrame) -> DataFrame:
    """Each loan's latest record and events up to every month in which one of them changed.

    Only the latest of a month is kept before a loan's months are put in order, so a loan has at most one row per month.
    """
    record = F.struct("loaded_at", "total_pymnt", "loan_status", _descending("grade").alias("first_grade"), "grade")
    records = book.where(F.col("id").isNotNull()).select("id", parsing.utc_month_start("loaded_at").alias("month"), record.alias("record"))
    happened, known = F.col("event_time"), F.greatest("event_time", "received_at")
    sides = [F.struct(parsing.utc_month_start(t).alias("month"), F.lit(late).alias("restated")) for t, late in ((known, False), (happened, True))]
    events = ev.usable(feed).select(
        F.col("loan_id").alias("id"), F.struct(*ev.event_order(), "loan_status").alias("event"), F.inline(F.array(*sides))
    )
    monthly = events.unionByName(records, allowMissingColumns=True).groupBy("id", "month").agg(
        F.max("record").alias("record"),
        F.max(F.when(~F.col("restated"), F.col("event"))).alias("known"),
        F.max(F.when(F.col("restated"), F.col("event"))).alias("restated"),
    )
    so_far = Window.partitionBy("id").orderBy("month")
    return monthly.select("id", "month", *(F.max(c).over(so_far).alias(c) for c in ("record", "known", "restated")))


def close_figures(book: DataFrame, feed: DataFrame, today: dt.date | None = None, grades=rules.GRADES) -> DataFrame:
    """Loans and charge-offs per month and grade, for every month with loads that has ended by ``today`` (UTC).

    Loans are counted where their standing changes, not once per month: a change adds the loan to its new grade and
    takes it from its old one, and running totals over the months give each close.
    """
    def lost(event: str) -> F.Column:
        return rules.charge_off_flag(F.coalesce(F.col(f"{event}.loan_status"), F.col("record.loan_status")))

    standing = F.struct(F.col("record.grade").alias("grade"), lost("known").alias("known"), lost("restated").alias("restated"))
    changes = _standings(book, feed).select("id", "month", standing.alias("now"))
    changes = changes.withColumn("before", F.lag("now").over(Window.partitionBy("id").orderBy("month")))
    changes = changes.where(~F.col("now").eqNullSafe(F.col("before")))
    signed = F.array(
        *(
            F.struct(F.lit(sign).alias("n"), *(F.col(f"{side}.{c}").alias(c) for c in ("grade", "known", "restated")))
            for sign, side in ((1, "now"), (-1, "before"))
        )
    )
    moves = changes.select("month", F.inline(signed)).where(F.col("grade").isin(*grades))
    moves = moves.groupBy("month", "grade").agg(
        F.sum("n").alias("loans"), F.sum(F.col("n") * F.col("known")).alias("charged_off"), F.sum(F.col("n") * F.col("restated")).alias("restated_charged_off")
    )
    ended = F.add_months("month", 1) <= (F.lit(today) if today else parsing.utc_date(F.current_timestamp()))
    closes = book.where(F.col("id").isNotNull()).select(parsing.utc_month_start("loaded_at").alias("month")).distinct().where(ended)
    closes = closes.select("month", F.explode(F.array(*map(F.lit, grades))).alias("grade"), F.lit(True).alias("closes"))
    so_far = Window.partitionBy("grade").orderBy("month")
    totals = moves.join(closes, ["month", "grade"], "full").select(
        F.col("month").alias("close_month"), "grade", "closes",
        *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("loans", "charged_off", "restated_charged_off")),
    )
    return totals.where("closes and loans > 0").drop("closes")


def month_end_close(book: DataFrame, feed: DataFrame, root: str, today: dt.date | None = None) -> DataFrame:
    """Close every ended month that is not closed yet and restate all of them; returns both side by side.

    Closed figures stand in the table ``closed``, a partition per month, and are never written again. Restated
    figures stand apart in ``restated`` and are replaced by each run. A month with loads is closed once it has ended;
    its loans are those loaded by then, with the status of the latest event that had been received.
    """
    figures = store.checkpointed(close_figures(book, feed, today))  # a row per month and grade
    closed_path = f"{root}/closed"
    closed = read_partitions(book.sparkSession, closed_path, CLOSED_SCHEMA, "close_month")
    fresh = figures.join(closed.select("close_month").distinct(), "close_month", "left_anti")
    replace_partitions(fresh.select("grade", "loans", "charged_off", "close_month"), closed_path, "close_month")
    restated = store.stored(figures.select("close_month", "grade", F.col("loans").alias("restated_loans"), "restated_charged_off"), f"{root}/restated")
    closed = read_partitions(book.sparkSession, closed_path, CLOSED_SCHEMA, "close_month")
    return closed.join(restated, ["close_month", "grade"], "left").select(
        "close_month", "grade", "loans", "charged_off", exact.pct("charged_off", "loans").alias("rate_pct"),
        "restated_charged_off", exact.pct("restated_charged_off", "restated_loans").alias("restated_rate_pct"),
    ).orderBy("close_month", "grade")


# Reference SQL (DuckDB): every loan looked up at every close.
MONTH_END_CLOSE_SQL = f"""
WITH b AS (SELECT *, {sq.utc('loaded_at')} AS loaded FROM loan_book WHERE id IS NOT NULL)
, m AS (SELECT DISTINCT date_trunc('month', loaded)::DATE AS close_month, date_trunc('month', loaded) + INTERVAL 1 MONTH AS fin FROM b)
, r AS (SELECT close_month, fin, id, grade, loan_status FROM m JOIN b ON loaded < fin
  QUALIFY row_number() OVER (PARTITION BY close_month, id ORDER BY loaded DESC, total_pymnt DESC NULLS LAST, loan_status DESC NULLS LAST, grade NULLS LAST) = 1)
, e AS (SELECT close_month, loan_id, arg_max(loan_status, (event_time, event_id)) AS restated,
    arg_max(loan_status, (event_time, event_id)) FILTER ({sq.utc('received_at')} < fin) AS known
  FROM m JOIN loan_status_feed ON {sq.utc('event_time')} < fin WHERE loan_id IS NOT NULL AND loan_status IS NOT NULL GROUP BY ALL)
, c AS (SELECT r.close_month, grade, count(*) AS loans,
    count(*) FILTER (coalesce(known, loan_status) IN ('Charged Off', 'Default')) AS charged_off,
    count(*) FILTER (coalesce(restated, loan_status) IN ('Charged Off', 'Default')) AS restated_charged_off
  FROM r LEFT JOIN e ON e.close_month = r.close_month AND loan_id = id WHERE grade IN {sq.GRADES} GROUP BY ALL)
SELECT close_month, grade, loans, charged_off, {sq.pct('charged_off', 'loans')} AS rate_pct,
  restated_charged_off, {sq.pct('restated_charged_off', 'loans')} AS restated_rate_pct FROM c"""
