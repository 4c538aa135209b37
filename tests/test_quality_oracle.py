"""Data-quality jobs against their reference SQL over the sample tables."""

import pytest
from pyspark.sql import functions as F

from creditlens import jobs
from creditlens.plans import quality as q
from tests.oracle import compare

CASES = [
    (jobs.book_dedup, q.BOOK_DEDUP_SQL),
    (jobs.duplicate_loan_ids, q.DUPLICATE_LOAN_IDS_SQL),
    (jobs.column_profile, q.COLUMN_PROFILE_SQL),
    (jobs.issue_date_audit, q.ISSUE_DATE_AUDIT_SQL),
    (jobs.rate_text_audit, q.RATE_TEXT_AUDIT_SQL),
    (jobs.status_vocabulary, q.STATUS_VOCABULARY_SQL),
    (jobs.loan_quarantine, q.LOAN_QUARANTINE_SQL),
    (jobs.book_load_batches, q.BOOK_LOAD_BATCHES_SQL),
    (jobs.borrower_exposure, q.BORROWER_EXPOSURE_SQL),
    (jobs.repeat_borrower_risk, q.REPEAT_BORROWER_RISK_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, sf, job, sql):
    base = f"{data_dir}/{sf}"
    compare(job(spark, base), base, sql)


def test_duplicate_ids_shuffle_no_column_but_the_id(spark):
    raw = spark.createDataFrame([("a", "x", 1)], "id string, loan_desc string, fico int")
    plan = q.duplicate_loan_ids(raw)._jdf.queryExecution().executedPlan().toString()
    shuffles = [x for x in plan.splitlines() if "Exchange" in x]
    assert shuffles and not any("loan_desc" in x or "fico" in x for x in shuffles)


def test_duplicate_ids_tell_records_apart_by_every_column(spark):
    # Made-up records: values that change places, missing and empty text, times a microsecond apart.
    t = "2020-01-01 00:00:00.00000"
    rows = [("same", "x", None, t + "1"), ("same", "x", None, t + "1"), ("moved", "x", None, t + "1"), ("moved", None, "x", t + "1"),
            ("empty", "", None, t + "1"), ("empty", None, None, t + "1"), ("time", "x", "y", t + "1"), ("time", "x", "y", t + "2"),
            ("", '","b":"', None, t + "1"), ("", "", '"', t + "1"), ("", "", '"', t + "1"),
            ("once", "x", None, t + "1"), (None, "x", None, t + "1"), (None, "x", None, t + "1")]
    raw = spark.createDataFrame(rows, "id string, a string, b string, t string").withColumn("t", F.col("t").cast("timestamp"))
    assert {r.id: tuple(r)[1:] for r in q.duplicate_loan_ids(raw).collect()} == {
        "same": (2, 1, False), "moved": (2, 2, True), "empty": (2, 2, True), "time": (2, 2, True), "": (3, 2, True)}
