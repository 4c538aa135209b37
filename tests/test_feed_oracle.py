"""Servicing-feed jobs and streams against their reference SQL over the sample tables."""

import pytest

from creditlens import jobs
from creditlens.plans import feed as f
from tests.oracle import compare

CASES = [
    (jobs.feed_dedup, f.FEED_DEDUP_SQL),
    (jobs.orphan_events, f.ORPHAN_EVENTS_SQL),
    (jobs.late_events, f.LATE_EVENTS_SQL),
    (jobs.feed_quarantine, f.FEED_QUARANTINE_SQL),
    (jobs.status_as_of, f.STATUS_AS_OF_SQL),
    (jobs.status_history_scd, f.STATUS_HISTORY_SCD_SQL),
    (jobs.roll_rate_matrix, f.ROLL_RATE_MATRIX_SQL),
    (jobs.monthly_status_snapshot, f.MONTHLY_STATUS_SNAPSHOT_SQL),
    (jobs.chargeoff_events_by_month, f.CHARGEOFF_EVENTS_BY_MONTH_SQL),
    (jobs.status_upsert, f.STATUS_UPSERT_SQL),
    (jobs.grade_benchmark_drift, f.GRADE_BENCHMARK_DRIFT_SQL),
    (jobs.time_to_chargeoff, f.TIME_TO_CHARGEOFF_SQL),
    (jobs.status_cure_rate, f.STATUS_CURE_RATE_SQL),
    (jobs.roll_rate_by_grade, f.ROLL_RATE_BY_GRADE_SQL),
    (jobs.vintage_seasoning_curve, f.VINTAGE_SEASONING_CURVE_SQL),
    (jobs.stream_feed_dedup, f.FEED_DEDUP_SQL),
    (jobs.stream_status_upsert, f.STREAM_STATUS_UPSERT_SQL),
    (jobs.stream_daily_chargeoffs, f.STREAM_DAILY_CHARGEOFFS_SQL),
    (jobs.stream_late_arrivals, f.STREAM_LATE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, sf, job, sql):
    base = f"{data_dir}/{sf}"
    compare(job(spark, base), base, sql)
