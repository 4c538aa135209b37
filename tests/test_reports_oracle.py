"""The clean view and six reports against their reference SQL over the sample tables."""

import pytest

from creditlens import jobs
from creditlens.plans import clean, reports
from tests.oracle import compare

CASES = [
    (jobs.clean_loans, clean.CLEAN_LOANS_SQL),
    (jobs.grade_benchmark, reports.GRADE_BENCHMARK_SQL),
    (jobs.vintage_cohorts, reports.VINTAGE_COHORTS_SQL),
    (jobs.risk_tier_pricing, reports.RISK_TIER_PRICING_SQL),
    (jobs.state_concentration, reports.STATE_CONCENTRATION_SQL),
    (jobs.npa_recovery, reports.NPA_RECOVERY_SQL),
    (jobs.monthly_trend, reports.MONTHLY_TREND_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, sf, job, sql):
    base = f"{data_dir}/{sf}"
    compare(job(spark, base), base, sql)
