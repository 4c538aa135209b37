"""Segment breakdowns against their reference SQL over the sample tables."""

import pytest

from creditlens import jobs
from creditlens.plans import segments as s
from tests.oracle import compare

CASES = [
    (jobs.subgrade_benchmark, s.SUBGRADE_BENCHMARK_SQL),
    (jobs.purpose_benchmark, s.PURPOSE_BENCHMARK_SQL),
    (jobs.term_benchmark, s.TERM_BENCHMARK_SQL),
    (jobs.home_ownership_benchmark, s.HOME_OWNERSHIP_BENCHMARK_SQL),
    (jobs.emp_length_benchmark, s.EMP_LENGTH_BENCHMARK_SQL),
    (jobs.pricing_gap_by_grade, s.PRICING_GAP_BY_GRADE_SQL),
    (jobs.grade_rate_intervals, s.GRADE_RATE_INTERVALS_SQL),
    (jobs.exposure_by_status, s.EXPOSURE_BY_STATUS_SQL),
    (jobs.payment_progress_by_vintage, s.PAYMENT_PROGRESS_BY_VINTAGE_SQL),
    (jobs.vintage_loss_severity, s.VINTAGE_LOSS_SEVERITY_SQL),
    (jobs.state_risk_tier_drift, s.STATE_RISK_TIER_DRIFT_SQL),
    (jobs.fico_band_curve, s.FICO_BAND_CURVE_SQL),
    (jobs.dti_band_curve, s.DTI_BAND_CURVE_SQL),
    (jobs.int_rate_band_curve, s.INT_RATE_BAND_CURVE_SQL),
    (jobs.income_band_curve, s.INCOME_BAND_CURVE_SQL),
    (jobs.fico_dti_grid, s.FICO_DTI_GRID_SQL),
    (jobs.grade_vintage_matrix, s.GRADE_VINTAGE_MATRIX_SQL),
    (jobs.state_grade_rollup, s.STATE_GRADE_ROLLUP_SQL),
    (jobs.risk_tier_by_state, s.RISK_TIER_BY_STATE_SQL),
    (jobs.risk_tier_by_vintage, s.RISK_TIER_BY_VINTAGE_SQL),
    (jobs.npa_by_state, s.NPA_BY_STATE_SQL),
    (jobs.npa_by_vintage, s.NPA_BY_VINTAGE_SQL),
    (jobs.vintage_top_states, s.VINTAGE_TOP_STATES_SQL),
    (jobs.state_share_pareto, s.STATE_SHARE_PARETO_SQL),
    (jobs.state_concentration_hhi, s.STATE_CONCENTRATION_HHI_SQL),
    (jobs.state_monthly_trend, s.STATE_MONTHLY_TREND_SQL),
    (jobs.grade_monthly_trend, s.GRADE_MONTHLY_TREND_SQL),
    (jobs.issuance_monthly_volume, s.ISSUANCE_MONTHLY_VOLUME_SQL),
    (jobs.loan_flags, s.LOAN_FLAGS_SQL),
    (jobs.emp_title_risk, s.EMP_TITLE_RISK_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, sf, job, sql):
    base = f"{data_dir}/{sf}"
    compare(job(spark, base), base, sql)
