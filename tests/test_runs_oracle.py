"""Writing, streaming and incremental jobs against reference SQL over the sample tables."""

import pytest

from creditlens import jobs
from creditlens.plans import clean, reports, runs
from tests.oracle import compare

CASES = [
    (jobs.clean_table_store, clean.CLEAN_LOANS_SQL),
    (jobs.stream_book_clean, clean.CLEAN_LOANS_SQL),
    (jobs.stream_grade_benchmark, reports.GRADE_BENCHMARK_SQL),
    (jobs.incremental_monthly_trend, reports.MONTHLY_TREND_SQL),
    (jobs.portfolio_reports_run, runs.REPORT_ROW_COUNTS_SQL),
    (jobs.report_csv_export, runs.REPORT_ROW_COUNTS_SQL),
    (jobs.loan_book_upsert, runs.LOAN_BOOK_UPSERT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, sf, job, sql):
    base = f"{data_dir}/{sf}"
    compare(job(spark, base), base, sql)
