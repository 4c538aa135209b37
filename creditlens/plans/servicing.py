"""Work that follows from the servicing feed: late loans for collections, and where young loans are heading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import exact, parsing, rules
from creditlens.operators import events as ev
from creditlens.plans import feed as feed_plan
from creditlens.plans import sqltext as sq

LATE_STATUSES = (rules.NPA_DOUBTFUL_STATUS, rules.NPA_SUBSTANDARD_STATUS)


def _is_late(status: str) -> F.Column:
    return F.coalesce(F.col(status).isin(*LATE_STATUSES), F.lit(False))


def collections_worklist(book: DataFrame, feed: DataFrame) -> DataFrame:
    """Loans that are late now: severity bucket, since when, how many late spells came before, and what is outstanding.

    A loan's status and payments are those of its latest event, else of its latest loaded record (by payments, status
    and amount where several were loaded at once). A late spell is an unbroken run of events with a late status.
    Only events of loans that are late now are put in order. Loans without events have no known start.
    """
    record = F.max(F.struct("loaded_at", "total_pymnt", "loan_status", "loan_amnt")).alias("record")
    records = book.where(F.col("id").isNotNull()).groupBy("id").agg(record)
    latest = ev.latest_per_loan(ev.usable(feed), ("loan_status", "total_pymnt"))
    latest = latest.select(F.col("loan_id").alias("id"), F.col("loan_status").alias("status"), F.col("total_pymnt").alias("paid"))
    late = records.join(latest, "id", "left").select(
        "id",
        F.coalesce("status", "record.loan_status").alias("status"),  # events in use always have a status
        (F.col("record.loan_amnt") - F.coalesce("paid", "record.total_pymnt")).alias("owed"),
    )
    late = late.where(F.col("status").isin(*LATE_STATUSES))
    theirs = ev.usable(feed).join(late.select(F.col("id").alias("loan_id")), "loan_id", "left_semi")
    starts = ev.with_previous_status(theirs).where(_is_late("loan_status") & ~_is_late("prev_status"))
    spells = starts.groupBy(F.col("loan_id").alias("id")).agg(F.max("event_time").alias("late_since"), F.count("*").alias("spells"))
    return late.join(spells, "id", "left").select(
        "id",
        rules.npa_bucket("status").alias("npa_bucket"),
        "late_since",
        F.coalesce(F.col("spells") - 1, F.lit(0)).cast("long").alias("earlier_spells"),
        exact.round_amount("owed", 8).alias("outstanding"),
    )


def vintage_loss_projection(book: DataFrame, feed: DataFrame, horizon: int = 36) -> DataFrame:
    """Charge-off rate that each issue month will have reached after ``horizon`` months, judged by older months.

    For each month on book, the share of loans charged off in it is taken over all issue months old enough to have
    passed it. A young month's rate so far is continued by the shares of the months still ahead of it. Only
    loans issued while the feed ran count, as earlier charge-offs of older ones are unknown.
    """
    span = feed.agg(*(parsing.utc_month_start(f("event_time")).alias(c) for f, c in ((F.min, "first"), (F.max, "last"))))
    loans = feed_plan.loans_with_issue_month(book).join(F.broadcast(span), F.col("issue_month").between(F.col("first"), F.col("last")))
    age = F.least(parsing.month_index("last") - parsing.month_index("issue_month"), F.lit(horizon)).cast("int")
    on_book = F.when(
        F.col("co_month").isNotNull(), F.greatest(parsing.month_index("co_month") - parsing.month_index("issue_month"), F.lit(0))
    )
    counts = (
        loans.join(feed_plan.first_charge_off_month(feed), "loan_id", "left")
        .groupBy("issue_month", age.alias("age"), on_book.alias("month"))
        .agg(F.count("*").alias("n"))
    )
    # From here on there is one row per issue month, with its charge-offs by month on book.
    by_month = F.map_from_entries(F.collect_list(F.when(F.col("month").isNotNull(), F.struct("month", "n"))))
    months = counts.groupBy("issue_month", "age").agg(F.sum("n").alias("loans"), by_month.alias("lost"))
    passed = months.select("loans", "lost", F.explode(F.sequence(F.lit(0), "age")).alias("month"))
    step = F.sum(F.coalesce(F.try_element_at("lost", F.col("month")), F.lit(0))) / F.sum("loans")
    ahead = Window.orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    steps = passed.groupBy("month").agg(step.alias("step")).select(
        F.col("month").alias("age"), F.coalesce(F.sum("step").over(ahead), F.lit(0.0)).alias("to_come")
    )
    so_far = F.aggregate(F.map_values(F.map_filter("lost", lambda month, n: month <= F.col("age"))), F.lit(0).cast("long"), lambda a, n: a + n)
    rows = months.withColumn("charged_off", so_far).withColumn("charged_off_pct", 100 * F.col("charged_off") / F.col("loans"))
    projected = (F.col("charged_off_pct") + 100 * F.col("to_come")).alias("projected_pct")
    return rows.join(steps, "age").select("issue_month", "loans", "age", "charged_off", "charged_off_pct", projected).orderBy("issue_month")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LATE = "('Late (31-120 days)', 'Late (16-30 days)')"

COLLECTIONS_WORKLIST_SQL = f"""
WITH b AS (SELECT * FROM loan_book WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id
    ORDER BY loaded_at DESC, total_pymnt DESC NULLS LAST, loan_status DESC NULLS LAST, loan_amnt DESC) = 1)
, e AS (SELECT DISTINCT * FROM loan_status_feed WHERE loan_id IS NOT NULL AND loan_status IS NOT NULL)
, s AS (SELECT *, loan_status IN {_LATE} AS late, lag(loan_status IN {_LATE}, 1, false) OVER w AS before,
    row_number() OVER (PARTITION BY loan_id ORDER BY event_time DESC, event_id DESC) AS back
  FROM e WINDOW w AS (PARTITION BY loan_id ORDER BY event_time, event_id))
, l AS (SELECT loan_id, max(event_time) FILTER (late AND NOT before) AS late_since, count(*) FILTER (late AND NOT before) AS spells,
    max(loan_status) FILTER (back = 1) AS status, max(total_pymnt) FILTER (back = 1) AS paid FROM s GROUP BY loan_id)
SELECT id, CASE coalesce(status, loan_status) WHEN 'Late (31-120 days)' THEN 'Doubtful' ELSE 'Substandard' END AS npa_bucket,
  late_since, coalesce(spells - 1, 0) AS earlier_spells, {sq.rounded('loan_amnt - coalesce(paid, total_pymnt)', '1', 8)} AS outstanding
FROM b LEFT JOIN l ON loan_id = id WHERE coalesce(status, loan_status) IN {_LATE}"""

VINTAGE_LOSS_PROJECTION_SQL = f"""
WITH span AS (SELECT date_trunc('month', min({sq.utc('event_time')})) AS a, date_trunc('month', max({sq.utc('event_time')})) AS z FROM loan_status_feed)
, l AS (SELECT id, min({sq.month_of()}) AS issue_month FROM loan_book WHERE id IS NOT NULL GROUP BY id)
, c AS (SELECT loan_id, date_trunc('month', min({sq.utc('event_time')})) AS co FROM loan_status_feed WHERE loan_status IN ('Charged Off', 'Default') GROUP BY loan_id)
, p AS (SELECT issue_month, least({sq.month_index('z')} - {sq.month_index('issue_month')}, 36)::INTEGER AS age,
    greatest({sq.month_index('co')} - {sq.month_index('issue_month')}, CASE WHEN co IS NOT NULL THEN 0 END) AS mob
  FROM l JOIN span ON issue_month BETWEEN a AND z LEFT JOIN c ON loan_id = id)
, s AS (SELECT a, count(*) FILTER (mob = a) / count(*) AS step FROM p JOIN range(37) r(a) ON age >= a GROUP BY a)
, m AS (SELECT issue_month, count(*) AS loans, age, count(*) FILTER (mob <= age) AS charged_off FROM p GROUP BY ALL)
SELECT *, 100 * charged_off / loans AS charged_off_pct,
  100 * charged_off / loans + 100 * coalesce((SELECT sum(step) FROM s WHERE a > age), 0) AS projected_pct FROM m"""
