"""Consecutive-event jobs where loans span several ranges: the result must be that of a
window over each loan."""

import contextlib
import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from creditlens.operators import events as ev
from creditlens.plans import feed as f
from creditlens.sources import tables
from tests.oracle import compare

CASES = [
    (lambda feed: f.status_history_scd(feed), f.STATUS_HISTORY_SCD_SQL),
    (lambda feed: f.roll_rate_matrix(feed), f.ROLL_RATE_MATRIX_SQL),
    (lambda feed: f.monthly_status_snapshot(feed), f.MONTHLY_STATUS_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=["status_history_scd", "roll_rate_matrix", "monthly_status_snapshot"])
def test_split_path_matches_reference_sql(spark, data_dir, sf, job, sql):
    base = f"{data_dir}/{sf}"
    with _many_small_ranges(spark):
        compare(job(tables.status_feed(spark, base)), base, sql)


def _made_up_feed(spark):
    # Made-up events: loan "H" holds most rows (with tied event times broken by event_id),
    # loans "A" and "B" are small, and "H" has a null status that neighbours must carry.
    t0 = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
    statuses = ["Current", "Late (16-30 days)", "Current", None, "Charged Off"]
    rows = []
    for i in range(400):
        rows.append((f"h{i:04d}", "H", t0 + dt.timedelta(hours=i // 3), statuses[i % 5]))
    for i in range(5):
        rows.append((f"a{i}", "A", t0 + dt.timedelta(days=i), statuses[(i + 1) % 5]))
    rows.append(("b0", "B", t0, "Current"))
    schema = "event_id string, loan_id string, event_time timestamp, loan_status string"
    return rows, spark.createDataFrame(rows, schema)


@contextlib.contextmanager
def _many_small_ranges(spark):
    """Sixteen uncoalesced shuffle partitions, so a few hundred rows span several ranges."""
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    saved = {k: spark.conf.get(k) for k in keys}
    spark.conf.set(keys[0], "16")
    spark.conf.set(keys[1], "false")
    try:
        yield
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def _brute_force(rows, step):
    by_loan = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by_loan.setdefault(r[1], []).append(r)
    out = {}
    for loan_rows in by_loan.values():
        for i, r in enumerate(loan_rows):
            j = i + step
            other = loan_rows[j] if 0 <= j < len(loan_rows) else None
            out[r[0]] = other
    return out


def _utc(t):
    # Collected timestamps are naive local time; compare instants.
    return None if t is None else t.astimezone(dt.timezone.utc)


@pytest.mark.parametrize("copies", [0, 1, 3])
def test_neighbours_of_a_hot_loan(spark, copies):
    rows, feed = _made_up_feed(spark)
    for _ in range(copies):
        feed = feed.unionAll(_made_up_feed(spark)[1])
    with _many_small_ranges(spark):
        nxt = ev.neighbour(feed, "event_time", 1, "next_time")
        prv = ev.neighbour(feed, "loan_status", -1, "prev_status")
        assert nxt.count() == prv.count() == len(rows)
        got_next = {r.event_id: _utc(r.next_time) for r in nxt.collect()}
        got_prev = {r.event_id: r.prev_status for r in prv.collect()}
    expect_next = {k: _utc(v[2] if v else None) for k, v in _brute_force(rows, 1).items()}
    expect_prev = {k: (v[3] if v else None) for k, v in _brute_force(rows, -1).items()}
    assert len(got_next) == len(rows) and len(got_prev) == len(rows)
    assert got_next == expect_next
    assert got_prev == expect_prev


def test_hot_loan_spans_several_ranges(spark):
    _, feed = _made_up_feed(spark)
    with _many_small_ranges(spark):
        ranged = feed.repartitionByRange(16, "loan_id", "event_time", "event_id")
        spans = ranged.where(F.col("loan_id") == "H").select(F.spark_partition_id().alias("p")).distinct().count()
    assert spans > 1


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_cure_rate_split_path_matches_reference_sql(spark, data_dir, sf):
    base = f"{data_dir}/{sf}"
    book, feed = tables.loan_book(spark, base), tables.status_feed(spark, base)
    with _many_small_ranges(spark):
        compare(f.status_cure_rate(book, feed), base, f.STATUS_CURE_RATE_SQL)
        compare(f.roll_rate_by_grade(book, feed), base, f.ROLL_RATE_BY_GRADE_SQL)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_split_path_with_many_ranges_equals_the_window(spark, data_dir, sf):
    events = ev.usable_events(tables.status_feed(spark, f"{data_dir}/{sf}"))
    with _many_small_ranges(spark):
        for column, step, alias in (("event_time", 1, "next_time"), ("loan_status", -1, "prev_status")):
            split = ev.neighbour(events, column, step, alias)
            loan = Window.partitionBy("loan_id").orderBy("event_time", "event_id")
            plain = events.withColumn(alias, (F.lead if step == 1 else F.lag)(column).over(loan))
            got = {r.event_id: r[alias] for r in split.select("event_id", alias).collect()}
            want = {r.event_id: r[alias] for r in plain.select("event_id", alias).collect()}
            assert len(got) == events.count() and got == want
