"""Six reports on eleven hand-checked loans, with row order asserted."""

from creditlens.plans import reports
from creditlens.plans.clean import clean_loans
from tests.fixtures import raw_loans, rows_of


def _clean(spark):
    return clean_loans(raw_loans(spark))


def test_clean_drops_missing_id(spark):
    assert _clean(spark).count() == 10


def test_grade_benchmark(spark):
    got = rows_of(reports.grade_benchmark(_clean(spark)))
    assert got == [
        ("B", 3, 2, "66.67", "11.00", "2666.67", "33.33", "Above Benchmark"),
        ("C", 3, 1, "33.33", "14.50", "2666.67", "33.33", "Below Benchmark"),
        ("A", 3, 0, "0.00", "7.00", "1333.33", "33.33", "Below Benchmark"),
    ]


def test_vintage_cohorts(spark):
    got = rows_of(reports.vintage_cohorts(_clean(spark)))
    assert got == [
        (2014, 3, "6000.00", 1, "33.33", 3),
        (2015, 4, "11000.00", 2, "50.00", 1),
        (2016, 2, "2000.00", 1, "50.00", 1),
    ]


def test_risk_tier_pricing(spark):
    clean = _clean(spark)
    got = rows_of(reports.risk_tier_pricing(clean, min_count=1))
    assert got == [
        ("High Risk", 2, "20.01", "704.50", "13.50", "100.00", "40.00"),
        ("Medium Risk", 4, "17.50", "699.75", "10.50", "25.00", "40.00"),
        ("Low Risk", 2, "8.00", "760.00", "7.00", "0.00", "40.00"),
    ]
    assert reports.risk_tier_pricing(clean).count() == 0


def test_state_concentration_keeps_ties(spark):
    got = rows_of(reports.state_concentration(_clean(spark), top_n=1))
    assert got == [
        ("NY", 2, "6000.00", "31.58", "100.00", "33.33", "High Risk"),
        ("TX", 2, "6000.00", "31.58", "50.00", "33.33", "High Risk"),
    ]
    full = rows_of(reports.state_concentration(_clean(spark)))
    assert [r[0] for r in full] == ["NY", "TX", "CA", "FL"]
    assert full[2] == ("CA", 3, "4000.00", "21.05", "0.00", "33.33", "Healthy")


def test_npa_recovery(spark):
    got = rows_of(reports.npa_recovery(_clean(spark)))
    assert got == [
        ("Loss", 4, "2400.00", "850.00", "6.54", "14.25"),
        ("Doubtful", 1, "800.00", "0.00", "0.00", None),
        ("Substandard", 1, "1600.00", "0.00", "0.00", "14.00"),
    ]


def test_monthly_trend(spark):
    got = rows_of(reports.monthly_trend(_clean(spark)))
    assert got == [
        ("2014-11", 1, 0, "0.00", "0.00", None, None),
        ("2014-12", 2, 1, "50.00", "0.50", 0, None),
        ("2015-01", 3, 2, "66.67", "1.00", 1, "100.00"),
        ("2015-04", 1, 0, "0.00", "1.00", 2, "-100.00"),
        ("2016-01", 2, 1, "50.00", "1.00", 0, None),
    ]
