"""Cleaning of dirty export values (all rows invented for the test)."""

import datetime as dt
from decimal import Decimal

from creditlens.plans.clean import CLEAN_COLUMNS, clean_loans
from tests.fixtures import raw_loans

D = Decimal


def _row(i, rate="10%", dti="10", issue="Dec-2015", status="Current", grade="A"):
    return (str(i), 1000, 1000, grade, status, rate, issue, "CA", dti, 700, 100, 0)


def _clean_by_id(spark, rows):
    return {r.id: r for r in clean_loans(raw_loans(spark, rows)).collect()}


def test_rate_and_dti_text(spark):
    rates = ["13.56%", "13.56", " 13.56%", " 13.56", "1.23455", "", "n/a", "12abc", "99999", None, "-1"]
    rows = [_row(i, rate=r, dti=r) for i, r in enumerate(rates)]
    got = _clean_by_id(spark, rows)
    want_rate = [D("13.5600")] * 4 + [D("1.2346"), None, None, None, None, None, D("-1.0000")]
    want_dti = [D("13.5600")] * 4 + [D("1.2346"), None, None, None, D("99999.0000"), None, D("-1.0000")]
    assert [got[str(i)].int_rate_clean for i in range(len(rates))] == want_rate
    assert [got[str(i)].dti_clean for i in range(len(rates))] == want_dti


def test_issue_dates(spark):
    texts = ["Dec-2015", "dec-2015", "DEC-2015", "Foo-2015", "December-2015", "", "Dec-15", "Dec-015",
             "2015-12-01", "Dec-2015 ", None]
    got = _clean_by_id(spark, [_row(i, issue=t) for i, t in enumerate(texts)])
    years = [got[str(i)].vintage_year for i in range(len(texts))]
    months = [got[str(i)].issue_month for i in range(len(texts))]
    dec = dt.date(2015, 12, 1)
    assert years == [2015] * 5 + [None] * 6
    assert months == [dec] * 3 + [None] * 8


def test_columns_ids_and_repeats(spark):
    rows = [_row(1), _row(1), _row(1, status="Default"), (None, 1, 1, "A", "Current", "", "", "", "", 1, 1, 1)]
    df = clean_loans(raw_loans(spark, rows))
    assert tuple(df.columns) == CLEAN_COLUMNS
    assert df.count() == 3
    types = dict(df.dtypes)
    assert types["int_rate_clean"] == "decimal(8,4)" and types["dti_clean"] == "decimal(10,4)"
    assert types["vintage_year"] == "int" and types["issue_month"] == "date"
