"""Jobs that keep state see records that arrive after their first run, and survive a stop while committing."""

import os

import pytest
from pyspark.sql import functions as F

from creditlens import jobs
from creditlens.plans import feed as feed_plan
from creditlens.plans import reports, runs
from creditlens.plans.clean import clean_loans
from creditlens.sources import store


def _rows(df):
    return sorted(str(r) for r in df.collect())


@pytest.fixture
def growing_book(spark, data_dir, scratch_dir):
    """A portfolio folder with half of the loan book, and a function that appends the rest."""
    book = spark.read.parquet(f"{data_dir}/sf0.001/loan_book.parquet")
    half = F.pmod(F.xxhash64("id", "loaded_at"), F.lit(2)) == 0
    path = f"{scratch_dir}/loan_book.parquet"
    book.where(half).write.parquet(path)
    return scratch_dir, lambda: book.where(~half).write.mode("append").parquet(path)


def test_current_loans_include_later_records_of_the_same_years(spark, growing_book):
    folder, append_rest = growing_book
    jobs.loan_book_upsert(spark, folder)
    append_rest()
    records = spark.read.parquet(f"{folder}/loan_book.parquet").where("id is not null").distinct()
    found = jobs.loan_book_upsert(spark, folder).agg(F.count("*"), F.sum("versions")).first()
    assert tuple(found) == tuple(records.agg(F.countDistinct("id"), F.count("*")).first())


def test_reports_and_models_are_kept_per_state_of_the_book(spark, growing_book):
    folder, append_rest = growing_book
    path = f"{folder}/loan_book.parquet"
    before = store.content_tag(spark.read.parquet(path))
    assert store.content_tag(spark.read.parquet(path)) == before
    append_rest()
    assert store.content_tag(spark.read.parquet(path)) != before


def test_trend_after_new_data_equals_the_full_report(spark, growing_book):
    folder, append_rest = growing_book
    jobs.incremental_monthly_trend(spark, folder)
    append_rest()
    whole = spark.read.parquet(f"{folder}/loan_book.parquet")
    assert jobs.incremental_monthly_trend(spark, folder).collect() == reports.monthly_trend(clean_loans(whole)).collect()


def test_a_stop_before_the_rename_leaves_the_last_commit(spark, scratch_dir):
    path = os.path.join(scratch_dir, "state", "_CURRENT")
    assert store.read_text(spark, path) is None
    store.write_text(spark, path, "one")
    with open(f"{path}.0123.draft", "w") as file:  # what a stopped job leaves
        file.write("tw")
    assert store.read_text(spark, path) == "one"
    store.write_text(spark, path, "two")
    assert store.read_text(spark, path) == "two"


def test_versions_keep_microseconds_and_ignore_the_time_zone(spark, data_dir, scratch_dir):
    one = spark.read.parquet(f"{data_dir}/sf0.001/loan_book.parquet").where("id is not null").limit(1)
    later = one.withColumn("loaded_at", F.timestamp_micros(F.unix_micros("loaded_at") + 1))
    table = runs.LoanBookUpsert(spark, f"{scratch_dir}/upsert")
    table.merge(one.unionByName(later))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        table.merge(one)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.versions for r in table.table().collect()] == [2]


def test_clean_view_is_published_by_name(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    jobs.register_view(spark, folder, "clean_for_test")
    again = jobs.register_view(spark, folder, "clean_for_test")
    assert _rows(again) == _rows(jobs.clean_loans(spark, folder)) == _rows(spark.table("clean_for_test"))


def test_a_loan_keeps_the_grade_of_its_first_record(spark):
    # Made-up loans: the first record of loan 1 has no issue month, loan 2 has none at all.
    book = [("1", "B", "n/a", 1), ("1", "A", "Jan-2015", 2), ("1", "C", "Mar-2015", 3), ("2", "A", None, 1), ("3", "A", "Jan-2015", 1)]
    feed = [(1, "1", "Charged Off", 100), (2, "2", "Default", 100), (3, "3", "Default", 40)]
    loans = spark.createDataFrame(book, "id string, grade string, issue_d string, day int").selectExpr("*", "timestamp_seconds(day * 86400) as loaded_at")
    events = spark.createDataFrame(feed, "event_id long, loan_id string, loan_status string, days int")
    events = events.selectExpr("*", "timestamp'2015-01-01 00:00:00' + make_interval(0, 0, 0, days) as event_time", "null as total_pymnt", "null as recoveries")
    found = feed_plan.time_to_chargeoff(loans, events).collect()
    assert [(x.grade, x.charged_off_loans, float(x.mean_months), x.median_months) for x in found] == [("A", 1, 1.0, 1), ("B", 1, 3.0, 3)]


def test_a_rewritten_load_month_is_counted_again(spark, data_dir, scratch_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/loan_book.parquet")
    trend = runs.IncrementalMonthlyTrend(spark, f"{scratch_dir}/trend")
    trend.apply(raw)
    worse = raw.withColumn("loan_status", F.lit("Charged Off"))
    assert trend.apply(worse) and trend.report().collect() == reports.monthly_trend(clean_loans(worse)).collect()
