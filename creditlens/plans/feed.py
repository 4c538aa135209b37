"""Servicing-feed analytics: deduplication, validation, point-in-time status, status
history, roll rates, snapshots, and the merge of the feed into the loan table.

The feed is an append-only log of status changes.  Redelivered copies share their
``event_id``; every job here counts an event once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import exact, parsing, rules
from creditlens.operators import events as ev
from creditlens.operators import segments as seg
from creditlens.plans import clean as clean_plan
from creditlens.plans import quality
from creditlens.plans import sqltext as sq
from creditlens.sources import store

UTC = dt.timezone.utc
HOUR_MICROS = 3_600_000_000


def _instant(value) -> F.Column:
    """A timestamp literal for an instant given as an aware datetime or UTC text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def book_ids(book: DataFrame) -> DataFrame:
    """Distinct non-null loan ids of the loan table."""
    return book.select(F.col("id").alias("loan_id")).where(F.col("loan_id").isNotNull()).distinct()


def feed_dedup(feed: DataFrame) -> DataFrame:
    """The feed with redelivered copies dropped: one row per event_id."""
    return ev.dedup_events(feed)


def orphan_events(feed: DataFrame, book: DataFrame) -> DataFrame:
    """Events naming a loan id that the loan table does not hold (exact text)."""
    events = ev.dedup_events(feed.where(F.col("loan_id").isNotNull()))
    return events.join(book_ids(book), "loan_id", "left_anti").select("event_id", "loan_id", "event_time")


def late_events(feed: DataFrame, max_delay_hours: float = 24) -> DataFrame:
    """Events that reached the feed more than ``max_delay_hours`` after they happened."""
    delay = ev.micros_between("event_time", "received_at")
    # Copies are identical, so only late events need deduplicating.
    late = ev.dedup_events(feed.where(delay > F.lit(int(max_delay_hours * HOUR_MICROS)))).withColumn("_delay", delay)
    return late.select(
        "event_id",
        "loan_id",
        "event_time",
        "received_at",
        exact.rounded(F.col("_delay"), F.lit(HOUR_MICROS)).alias("delay_hours"),
    )


def feed_quarantine(feed: DataFrame, book: DataFrame) -> DataFrame:
    """Events failing a validity check, with the reasons in check order."""
    known = book_ids(book).withColumn("_known", F.lit(True))
    events = ev.dedup_events(feed).join(known, "loan_id", "left")
    checks = [
        ("missing_loan_id", F.col("loan_id").isNull()),
        ("unknown_loan", F.col("loan_id").isNotNull() & F.col("_known").isNull()),
        ("missing_status", F.col("loan_status").isNull()),
        (
            "unknown_status",
            F.col("loan_status").isNotNull() & ~F.col("loan_status").isin(*rules.KNOWN_STATUSES),
        ),
        ("received_before_event", F.col("received_at") < F.col("event_time")),
    ]
    out = events.select("event_id", "loan_id", "loan_status", quality.reasons_array(checks).alias("reasons"))
    return out.where(F.size("reasons") > 0)


DEFAULT_AS_OF = "2018-01-01T00:00:00+00:00"


def status_as_of(feed: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each loan's status as known at ``as_of``: its latest event already received then."""
    cut = _instant(as_of)
    known = feed.where((F.col("event_time") <= cut) & (F.col("received_at") <= cut))  # reaches the scan
    return ev.latest_per_loan(ev.usable(known))


def status_history_scd(feed: DataFrame) -> DataFrame:
    """Validity intervals of every usable event, marking each loan's current status."""
    events = ev.with_next_time(feed)
    return events.select(
        "event_id",
        "loan_id",
        "loan_status",
        F.col("event_time").alias("valid_from"),
        F.col("next_time").alias("valid_to"),
        F.col("next_time").isNull().alias("is_current"),
    )


def transitions(feed: DataFrame) -> DataFrame:
    """Status transitions between consecutive usable events of each loan."""
    events = ev.with_previous_status(feed)
    moves = events.where(F.col("prev_status").isNotNull())
    return moves.groupBy(F.col("prev_status").alias("from_status"), F.col("loan_status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def roll_rate_matrix(feed: DataFrame) -> DataFrame:
    """Transition counts and roll rates (share of all moves out of a status)."""
    t = transitions(feed)
    t = t.withColumn("_out", F.sum("transitions").over(Window.partitionBy("from_status")))
    return t.select(
        "from_status", "to_status", "transitions", exact.pct("transitions", "_out").alias("roll_rate_pct")
    ).orderBy("from_status", "to_status")


def monthly_status_snapshot(
    feed: DataFrame, first_month: str = "2016-01", last_month: str = "2019-03"
) -> DataFrame:
    """Month-end count of loans per status, rebuilt from the feed.

    A loan's event is its status at the end of every month from the event's month up to
    the month before its next event's month (or the last month), so each event expands
    into the months it was current and a single aggregation counts them.
    """
    y0, m0 = map(int, first_month.split("-"))
    y1, m1 = map(int, last_month.split("-"))
    lo, hi = y0 * 12 + m0 - 1, y1 * 12 + m1 - 1
    events = ev.with_next_time(feed)
    start = parsing.month_index(parsing.utc_month_start("event_time"))
    stop = F.coalesce(parsing.month_index(parsing.utc_month_start("next_time")) - 1, F.lit(hi))
    spans = events.select(
        "loan_status", F.greatest(start, F.lit(lo)).alias("a"), F.least(stop, F.lit(hi)).alias("b")
    ).where(F.col("a") <= F.col("b"))
    months = spans.select("loan_status", F.explode(F.sequence("a", "b")).alias("mi"))
    g = months.groupBy("mi", "loan_status").agg(F.count(F.lit(1)).alias("loans"))
    g = g.withColumn("_all", F.sum("loans").over(Window.partitionBy("mi")))
    month = F.make_date((F.col("mi") / 12).cast("int"), (F.col("mi") % 12 + 1).cast("int"), F.lit(1))
    return g.select(
        parsing.month_key(month).alias("snapshot_month"),
        "loan_status",
        "loans",
        exact.pct("loans", "_all").alias("share_pct"),
    ).orderBy("snapshot_month", "loan_status")


def chargeoff_events_by_month(feed: DataFrame, window: int = 3) -> DataFrame:
    """Charge-off events by the month they happened, with a trailing mean."""
    co = ev.charge_off_events(feed).withColumn("m", parsing.utc_month_start("event_time"))
    per_month = co.groupBy("m").agg(
        F.count(F.lit(1)).alias("chargeoff_events"), F.count_distinct("loan_id").alias("loans_charged_off")
    )
    first = co.groupBy("loan_id").agg(F.min("m").alias("m")).groupBy("m").agg(
        F.count(F.lit(1)).alias("first_time_loans")
    )
    g = per_month.join(first, "m", "left").fillna(0, ["first_time_loans"])
    g = seg.with_trend(g, "m", "chargeoff_events", rows=window)
    return g.select(
        parsing.month_key("m").alias("event_month"),
        "chargeoff_events",
        "loans_charged_off",
        F.col("first_time_loans").cast("long").alias("first_time_loans"),
        exact.mean2(F.col("roll_sum"), F.col("roll_cnt")).alias("rolling_3mo_avg_events"),
    ).orderBy("event_month")


UPSERT_COLUMNS = (
    "id",
    "loan_amnt",
    "funded_amnt",
    "grade",
    "loan_status",
    "int_rate",
    "issue_d",
    "addr_state",
    "dti",
    "fico_range_low",
    "total_pymnt",
    "recoveries",
    "loaded_at",
)


def status_upsert(book: DataFrame, feed: DataFrame) -> DataFrame:
    """Loan rows carrying their latest usable event's status and payment totals.

    Payment totals the event leaves null (unknown) keep the loan table's values.  The
    merge is a left join of the loan rows with one latest event per loan, so running it
    again with the same feed gives the same table.
    """
    latest = ev.latest_per_loan(ev.usable(feed)).select(
        F.col("loan_id").alias("id"),
        F.col("loan_status").alias("_status"),
        F.col("total_pymnt").alias("_paid"),
        F.col("recoveries").alias("_rec"),
        F.col("event_id").alias("last_event_id"),
    )
    rows = book.where(F.col("id").isNotNull()).select(*UPSERT_COLUMNS)
    merged = rows.join(latest, "id", "left")
    replaced = {
        "loan_status": F.when(F.col("last_event_id").isNotNull(), F.col("_status")).otherwise(F.col("loan_status")),
        "total_pymnt": F.coalesce(F.col("_paid"), F.col("total_pymnt")),
        "recoveries": F.coalesce(F.col("_rec"), F.col("recoveries")),
    }
    return merged.select(*[replaced.get(c, F.col(c)).alias(c) for c in UPSERT_COLUMNS], "last_event_id")


def grade_benchmark_drift(book: DataFrame, feed: DataFrame, grades=rules.GRADES) -> DataFrame:
    """How each grade's charge-off rate and flag move once the feed is merged in."""

    def summary(raw: DataFrame, tag: str) -> DataFrame:
        loans = clean_plan.clean_loans(raw).where(F.col("grade").isin(*grades))
        g = seg.with_pooled(seg.summarize(loans, "grade"))
        return g.select(
            "grade",
            F.col("k").alias(f"k_{tag}"),
            F.col("n").alias(f"n_{tag}"),
            seg.rate().alias(f"rate_{tag}"),
            F.when(seg.above_pooled(), "Above Benchmark").otherwise("Below Benchmark").alias(f"flag_{tag}"),
        )

    before = summary(book, "before")
    after = summary(status_upsert(book, feed), "after")
    j = before.join(after, "grade", "full")
    kb, nb, ka, na = (exact.as_int(F.col(c)) for c in ("k_before", "n_before", "k_after", "n_after"))
    change = exact.rounded(ka * nb - kb * na, na * nb, factor=100)
    return j.select(
        "grade",
        F.col("rate_before"),
        F.col("rate_after"),
        change.alias("change_pp"),
        "flag_before",
        "flag_after",
        (
            F.col("flag_before").isNotNull()
            & F.col("flag_after").isNotNull()
            & (F.col("flag_before") != F.col("flag_after"))
        ).alias("flag_changed"),
    ).orderBy("grade")


def loans_with_issue_month(book: DataFrame, with_grade: bool = False) -> DataFrame:
    """One row per distinct loan id having a parsed issue month (the earliest of its rows).

    With ``with_grade``, the grade of the loan's earliest-loaded row is added, whether or not that
    row has an issue month (on a loaded_at tie a non-null grade first, then the smallest text).
    """
    aggs = [F.min(parsing.issue_month("issue_d")).alias("issue_month")]
    if with_grade:
        aggs.append(_first_grade())
    loans = book.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("loan_id")).agg(*aggs)
    return loans.where(F.col("issue_month").isNotNull())


def _first_grade() -> F.Column:
    first = F.min(F.struct("loaded_at", F.col("grade").isNull().alias("_g_null"), "grade"))
    return first.getField("grade").alias("grade")


def loan_grades(book: DataFrame) -> DataFrame:
    """One row per distinct loan id with the grade of its earliest-loaded row (on a
    loaded_at tie a non-null grade first, then the smallest text)."""
    return book.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("loan_id")).agg(_first_grade())


def status_cure_rate(book: DataFrame, feed: DataFrame, grades=rules.GRADES) -> DataFrame:
    """Per grade: loans in the feed, loans that were ever delinquent, and the share of those
    that cured (moved from a delinquent status straight back to 'Current' at least once).

    Consecutive events come from the skew-safe previous-status operator; each loan folds to
    two flags by a partial aggregate before the join with its grade.
    """
    events = ev.with_previous_status(feed)
    cured = rules.is_delinquent("prev_status") & (F.col("loan_status") == rules.CURED_STATUS)
    flags = events.groupBy("loan_id").agg(
        F.max(rules.is_delinquent("loan_status").cast("int")).alias("late"),
        F.max(cured.cast("int")).alias("cured"),
    )
    j = flags.join(loan_grades(book), "loan_id").where(F.col("grade").isin(*grades))
    g = j.groupBy("grade").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("late").alias("delinquent_loans"),
        F.sum("cured").alias("cured_loans"),
    )
    return g.select(
        "grade", "loans", "delinquent_loans", "cured_loans", exact.pct("cured_loans", "delinquent_loans").alias("cure_rate_pct")
    ).orderBy("grade")


def roll_rate_by_grade(book: DataFrame, feed: DataFrame, grades=rules.GRADES) -> DataFrame:
    """The roll-rate matrix per loan grade: transition counts between consecutive usable
    events and each move's share of all moves out of its status within the grade.

    Moves are counted per (loan, from, to) before the join with grades, so a loan with a
    long history brings at most one row per distinct move to the join.
    """
    events = ev.with_previous_status(feed).where(F.col("prev_status").isNotNull())
    per_loan = events.groupBy(
        "loan_id", F.col("prev_status").alias("from_status"), F.col("loan_status").alias("to_status")
    ).agg(F.count(F.lit(1)).alias("n"))
    j = per_loan.join(loan_grades(book), "loan_id").where(F.col("grade").isin(*grades))
    g = j.groupBy("grade", "from_status", "to_status").agg(F.sum("n").alias("transitions"))
    g = g.withColumn("_out", F.sum("transitions").over(Window.partitionBy("grade", "from_status")))
    return g.select(
        "grade", "from_status", "to_status", "transitions", exact.pct("transitions", "_out").alias("roll_rate_pct")
    ).orderBy("grade", "from_status", "to_status")


def first_charge_off_month(feed: DataFrame) -> DataFrame:
    co = ev.usable(feed).where(rules.charge_off_filter("loan_status"))  # copies don't change a minimum
    return co.groupBy("loan_id").agg(parsing.utc_month_start(F.min("event_time")).alias("co_month"))


def _months_on_book() -> F.Column:
    return F.greatest(
        parsing.month_index("co_month") - parsing.month_index("issue_month"), F.lit(0)
    ).cast("int")


def time_to_chargeoff(book: DataFrame, feed: DataFrame, grades=rules.GRADES) -> DataFrame:
    """Months from issue to first charge-off event per grade: mean, lower median, max."""
    loans = loans_with_issue_month(book, with_grade=True).where(F.col("grade").isin(*grades))
    j = loans.join(first_charge_off_month(feed), "loan_id").withColumn("mob", _months_on_book())
    g = j.groupBy("grade").agg(
        F.count(F.lit(1)).alias("charged_off_loans"),
        F.sum("mob").alias("_s"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY mob)").alias("median_months"),
        F.max("mob").alias("max_months"),
    )
    return g.select(
        "grade",
        "charged_off_loans",
        exact.mean2(F.col("_s"), F.col("charged_off_loans")).alias("mean_months"),
        F.col("median_months").cast("int").alias("median_months"),
        F.col("max_months").cast("int").alias("max_months"),
    ).orderBy("grade")


def vintage_seasoning_curve(book: DataFrame, feed: DataFrame, max_months: int = 120) -> DataFrame:
    """Cumulative charge-off rate of each issue year by months on book (0 to ``max_months``)."""
    loans = loans_with_issue_month(book).withColumn("vintage_year", F.year("issue_month"))
    per_year = loans.groupBy("vintage_year").agg(F.count(F.lit(1)).alias("loans"))
    co = loans.join(first_charge_off_month(feed), "loan_id").withColumn("months_on_book", _months_on_book())
    co_counts = co.groupBy("vintage_year", "months_on_book").agg(F.count(F.lit(1)).alias("_c"))
    grid = per_year.select(
        "vintage_year", "loans", F.explode(F.sequence(F.lit(0), F.lit(max_months))).alias("months_on_book")
    )
    g = grid.join(co_counts, ["vintage_year", "months_on_book"], "left").fillna(0, ["_c"])
    w = Window.partitionBy("vintage_year").orderBy("months_on_book").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    g = g.withColumn("cum_charged_off", F.sum("_c").over(w).cast("long"))
    return g.select(
        "vintage_year",
        "months_on_book",
        "loans",
        "cum_charged_off",
        exact.pct("cum_charged_off", "loans").alias("cum_rate_pct"),
    ).orderBy("vintage_year", "months_on_book")


def status_markov_projection(book: DataFrame, feed: DataFrame, steps: int = 12) -> DataFrame:
    """Project the status mix ``steps`` months ahead with the feed's roll-rate matrix.

    The start vector is the book's status mix; each step is a join of the vector with
    the transition probabilities and one aggregation, all over a few dozen rows.
    Statuses with no outgoing transition keep their share.
    """
    t = transitions(feed)
    t = t.withColumn("p", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_status")))
    p = t.select(F.col("from_status").alias("s"), F.col("to_status").alias("to"), "p")
    start = clean_plan.clean_loans(book).where(F.col("loan_status").isNotNull())
    v = start.groupBy(F.col("loan_status").alias("s")).agg(F.count(F.lit(1)).alias("c"))
    v = v.select("s", (F.col("c") / F.sum("c").over(Window.partitionBy())).alias("share"))
    states = v.select("s").union(p.select("s")).union(p.select(F.col("to").alias("s"))).distinct()
    stay = states.join(p.select("s").distinct(), "s", "left_anti").select(
        "s", F.col("s").alias("to"), F.lit(1.0).alias("p")
    )
    # Both are a few dozen rows; checkpointing them keeps every step from re-reading the feed.
    store.shared_dir(book.sparkSession)
    p_full = p.unionByName(stay).checkpoint()
    v = v.checkpoint()
    parts = []
    for k in range(1, steps + 1):
        v = v.join(p_full, "s").groupBy(F.col("to").alias("s")).agg(F.sum(F.col("share") * F.col("p")).alias("share"))
        v = v.checkpoint()
        parts.append(v.select(F.lit(k).alias("step"), F.col("s").alias("loan_status"), "share"))
    res = parts[0]
    for part in parts[1:]:
        res = res.unionByName(part)
    return res.where(F.col("share") > 0).orderBy("step", "loan_status")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_EVENTS = "WITH e AS (SELECT DISTINCT * FROM loan_status_feed)"
_USABLE = _EVENTS + ", u AS (SELECT * FROM e WHERE loan_id IS NOT NULL AND loan_status IS NOT NULL)"
_ORDERED = "ORDER BY event_time, event_id"

FEED_DEDUP_SQL = "SELECT DISTINCT * FROM loan_status_feed"

ORPHAN_EVENTS_SQL = f"""{_EVENTS}
SELECT event_id, loan_id, event_time FROM e
WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT id FROM loan_book WHERE id IS NOT NULL)"""

LATE_EVENTS_SQL = f"""{_EVENTS}, d AS (SELECT *, epoch_us(received_at) - epoch_us(event_time) AS us FROM e)
SELECT event_id, loan_id, event_time, received_at, {sq.rounded('us', '3600000000')} AS delay_hours
FROM d WHERE us > 86400000000"""

FEED_QUARANTINE_SQL = f"""{_EVENTS}
, r AS (
  SELECT event_id, loan_id, loan_status, list_filter([
      CASE WHEN loan_id IS NULL THEN 'missing_loan_id' END,
      CASE WHEN loan_id IS NOT NULL AND loan_id NOT IN (SELECT id FROM loan_book WHERE id IS NOT NULL)
           THEN 'unknown_loan' END,
      CASE WHEN loan_status IS NULL THEN 'missing_status' END,
      CASE WHEN loan_status IS NOT NULL AND loan_status NOT IN ('Current', 'In Grace Period', 'Late (16-30 days)',
           'Late (31-120 days)', 'Default', 'Charged Off', 'Fully Paid') THEN 'unknown_status' END,
      CASE WHEN received_at < event_time THEN 'received_before_event' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM e
)
SELECT * FROM r WHERE len(reasons) > 0"""


def _latest_sql(where: str = "") -> str:
    return f"""{_USABLE}
, k AS (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY event_time DESC, event_id DESC) AS rn
        FROM u {where})
SELECT loan_id, loan_status, total_pymnt, recoveries, event_id, event_time FROM k WHERE rn = 1"""


STATUS_AS_OF_SQL = _latest_sql(
    "WHERE event_time <= TIMESTAMPTZ '2018-01-01 00:00:00+00' AND received_at <= TIMESTAMPTZ '2018-01-01 00:00:00+00'"
)
STREAM_STATUS_UPSERT_SQL = _latest_sql()

STATUS_HISTORY_SCD_SQL = f"""{_USABLE}
, w AS (SELECT *, lead(event_time) OVER (PARTITION BY loan_id {_ORDERED}) AS nt FROM u)
SELECT event_id, loan_id, loan_status, event_time AS valid_from, nt AS valid_to, nt IS NULL AS is_current FROM w"""

ROLL_RATE_MATRIX_SQL = f"""{_USABLE}
, w AS (SELECT *, lag(loan_status) OVER (PARTITION BY loan_id {_ORDERED}) AS prev FROM u)
, t AS (SELECT prev AS from_status, loan_status AS to_status, count(*) AS transitions FROM w
        WHERE prev IS NOT NULL GROUP BY 1, 2)
, o AS (SELECT *, sum(transitions) OVER (PARTITION BY from_status) AS total FROM t)
SELECT from_status, to_status, transitions, {sq.pct('transitions', 'total')} AS roll_rate_pct FROM o"""

MONTHLY_STATUS_SNAPSHOT_SQL = f"""{_USABLE}
, m AS (SELECT CAST(d AS DATE) AS month_start FROM range(DATE '2016-01-01', DATE '2019-04-01', INTERVAL 1 MONTH) t(d))
, c AS (
  SELECT m.month_start, u.loan_id, u.loan_status,
         row_number() OVER (PARTITION BY m.month_start, u.loan_id ORDER BY u.event_time DESC, u.event_id DESC) AS rn
  FROM m JOIN u ON {sq.utc('u.event_time')} < m.month_start + INTERVAL 1 MONTH
)
, g AS (SELECT month_start, loan_status, count(*) AS loans FROM c WHERE rn = 1 GROUP BY 1, 2)
, s AS (SELECT *, sum(loans) OVER (PARTITION BY month_start) AS total FROM g)
SELECT strftime(month_start, '%Y-%m') AS snapshot_month, loan_status, loans, {sq.pct('loans', 'total')} AS share_pct
FROM s"""

CHARGEOFF_EVENTS_BY_MONTH_SQL = f"""{_USABLE}
, c AS (SELECT *, date_trunc('month', {sq.utc('event_time')})::DATE AS m FROM u
        WHERE loan_status IN ('Charged Off', 'Default'))
, g AS (SELECT m, count(*) AS ev, count(DISTINCT loan_id) AS loans FROM c GROUP BY m)
, f AS (SELECT m, count(*) AS first_time FROM (SELECT loan_id, min(m) AS m FROM c GROUP BY loan_id) GROUP BY m)
, w AS (
  SELECT g.*, coalesce(f.first_time, 0) AS first_time,
         sum(ev) OVER (ORDER BY g.m ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rs,
         count(ev) OVER (ORDER BY g.m ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rc
  FROM g LEFT JOIN f ON f.m = g.m
)
SELECT strftime(m, '%Y-%m') AS event_month, ev AS chargeoff_events, loans AS loans_charged_off,
       first_time::BIGINT AS first_time_loans, {sq.rounded('rs', 'rc')} AS rolling_3mo_avg_events
FROM w"""

_UPSERTED = f"""{_USABLE}
, k AS (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY event_time DESC, event_id DESC) AS rn FROM u)
, l AS (SELECT * FROM k WHERE rn = 1 AND loan_id IN (SELECT id FROM loan_book))
, upserted AS (
  SELECT b.id, b.loan_amnt, b.funded_amnt, b.grade,
         CASE WHEN l.event_id IS NOT NULL THEN l.loan_status ELSE b.loan_status END AS loan_status,
         b.int_rate, b.issue_d, b.addr_state, b.dti, b.fico_range_low,
         coalesce(l.total_pymnt, b.total_pymnt) AS total_pymnt, coalesce(l.recoveries, b.recoveries) AS recoveries,
         b.loaded_at, l.event_id AS last_event_id
  FROM loan_book b LEFT JOIN l ON l.loan_id = b.id
  WHERE b.id IS NOT NULL
)"""

STATUS_UPSERT_SQL = _UPSERTED + "\nSELECT * FROM upserted"


def _grade_summary_sql(source: str, tag: str) -> str:
    return f"""
  SELECT grade, n AS n_{tag}, k AS k_{tag}, {sq.pct('k', 'n')} AS rate_{tag},
         CASE WHEN {sq.gt('k', 'n', 'pk', 'pn')} THEN 'Above Benchmark' ELSE 'Below Benchmark' END AS flag_{tag}
  FROM (SELECT *, sum(k) OVER () AS pk, sum(n) OVER () AS pn FROM (
    SELECT grade, count(*) AS n, sum({sq.CO}) AS k FROM {source}
    WHERE id IS NOT NULL AND grade IN {sq.GRADES} GROUP BY grade))"""


GRADE_BENCHMARK_DRIFT_SQL = f"""{_UPSERTED}
, b AS ({_grade_summary_sql('loan_book', 'before')})
, a AS ({_grade_summary_sql('upserted', 'after')})
SELECT coalesce(b.grade, a.grade) AS grade, rate_before, rate_after,
       {sq.pct('CAST(k_after AS HUGEINT) * n_before - CAST(k_before AS HUGEINT) * n_after',
               'CAST(n_after AS HUGEINT) * n_before')} AS change_pp,
       flag_before, flag_after,
       coalesce(flag_before IS NOT NULL AND flag_after IS NOT NULL AND flag_before <> flag_after, false) AS flag_changed
FROM b FULL JOIN a ON a.grade = b.grade"""

_LOANS = f"""
, rows AS (SELECT *, {sq.month_of()} AS im FROM loan_book WHERE id IS NOT NULL)
, loans AS (
  SELECT id AS loan_id, min(im) AS issue_month,
         arg_min_null(grade, (loaded_at, grade IS NULL, grade)) AS grade
  FROM rows GROUP BY id HAVING min(im) IS NOT NULL
)
, co AS (
  SELECT loan_id, date_trunc('month', {sq.utc('min(event_time)')})::DATE AS co_month FROM u
  WHERE loan_status IN ('Charged Off', 'Default') GROUP BY loan_id
)"""

TIME_TO_CHARGEOFF_SQL = f"""{_USABLE}{_LOANS}
, j AS (SELECT l.grade, greatest({sq.month_index('c.co_month')} - {sq.month_index('l.issue_month')}, 0) AS mob
        FROM loans l JOIN co c ON c.loan_id = l.loan_id WHERE l.grade IN {sq.GRADES})
, r AS (SELECT *, row_number() OVER (PARTITION BY grade ORDER BY mob) AS rn, count(*) OVER (PARTITION BY grade) AS n
        FROM j)
SELECT grade, count(*) AS charged_off_loans, {sq.rounded('sum(mob)', 'count(*)')} AS mean_months,
       CAST(max(CASE WHEN rn = CAST(ceil(n / 2.0) AS BIGINT) THEN mob END) AS INTEGER) AS median_months,
       CAST(max(mob) AS INTEGER) AS max_months
FROM r GROUP BY grade"""

_DELINQUENT = "('In Grace Period', 'Late (16-30 days)', 'Late (31-120 days)')"
_PREVIOUS = f"""
, w AS (SELECT *, lag(loan_status) OVER (PARTITION BY loan_id {_ORDERED}) AS prev FROM u)
, gr AS (SELECT id AS loan_id, arg_min_null(grade, (loaded_at, grade IS NULL, grade)) AS grade
         FROM loan_book WHERE id IS NOT NULL GROUP BY id)"""

STATUS_CURE_RATE_SQL = f"""{_USABLE}{_PREVIOUS}
, f AS (SELECT loan_id, max(CASE WHEN loan_status IN {_DELINQUENT} THEN 1 ELSE 0 END) AS late,
               max(CASE WHEN prev IN {_DELINQUENT} AND loan_status = 'Current' THEN 1 ELSE 0 END) AS cured
        FROM w GROUP BY loan_id)
, j AS (SELECT gr.grade, f.late, f.cured FROM f JOIN gr ON gr.loan_id = f.loan_id WHERE gr.grade IN {sq.GRADES})
SELECT grade, count(*) AS loans, sum(late) AS delinquent_loans, sum(cured) AS cured_loans,
       {sq.pct('sum(cured)', 'sum(late)')} AS cure_rate_pct
FROM j GROUP BY grade"""

ROLL_RATE_BY_GRADE_SQL = f"""{_USABLE}{_PREVIOUS}
, t AS (SELECT gr.grade, w.prev AS from_status, w.loan_status AS to_status, count(*) AS transitions
        FROM w JOIN gr ON gr.loan_id = w.loan_id WHERE w.prev IS NOT NULL AND gr.grade IN {sq.GRADES} GROUP BY 1, 2, 3)
, o AS (SELECT *, sum(transitions) OVER (PARTITION BY grade, from_status) AS total FROM t)
SELECT grade, from_status, to_status, transitions, {sq.pct('transitions', 'total')} AS roll_rate_pct FROM o"""

VINTAGE_SEASONING_CURVE_SQL = f"""{_USABLE}{_LOANS}
, j AS (SELECT year(l.issue_month) AS vintage_year,
               CASE WHEN c.co_month IS NOT NULL
                    THEN greatest({sq.month_index('c.co_month')} - {sq.month_index('l.issue_month')}, 0) END AS mob
        FROM loans l LEFT JOIN co c ON c.loan_id = l.loan_id)
, grid AS (SELECT DISTINCT vintage_year, CAST(m AS INTEGER) AS months_on_book FROM j, range(0, 121) t(m))
SELECT g.vintage_year, g.months_on_book,
       (SELECT count(*) FROM j WHERE j.vintage_year = g.vintage_year) AS loans,
       (SELECT count(*) FROM j WHERE j.vintage_year = g.vintage_year AND j.mob <= g.months_on_book) AS cum_charged_off,
       {sq.pct('(SELECT count(*) FROM j WHERE j.vintage_year = g.vintage_year AND j.mob <= g.months_on_book)',
               '(SELECT count(*) FROM j WHERE j.vintage_year = g.vintage_year)')} AS cum_rate_pct
FROM grid g"""

STREAM_DAILY_CHARGEOFFS_SQL = f"""{_USABLE}
SELECT CAST({sq.utc('event_time')} AS DATE) AS event_day, count(*) AS chargeoff_events,
       count(DISTINCT loan_id) AS loans
FROM u WHERE loan_status IN ('Charged Off', 'Default') GROUP BY 1"""

STREAM_LATE_ARRIVALS_SQL = f"""{_EVENTS}
, d AS (SELECT CAST({sq.utc('received_at')} AS DATE) AS received_day,
               epoch_us(received_at) - epoch_us(event_time) AS us FROM e)
SELECT received_day, count(*) AS events, count(CASE WHEN us > 86400000000 THEN 1 END) AS late_events,
       {sq.rounded('max(us)', '3600000000')} AS max_delay_hours
FROM d GROUP BY received_day"""
