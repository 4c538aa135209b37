"""Risk measures, the walk-forward test, payment schedules and the intake run against brute-force answers."""

import random
from decimal import Decimal

import pytest

from creditlens import jobs
from creditlens.operators.discrimination import separation
from creditlens.plans import cashflow, intake, reports, validation
from creditlens.plans.clean import clean_loans
from creditlens.sources import store, tables
from tests.oracle import compare


def _all_pairs(rows):
    bad, good = ([v for v, is_bad in rows if is_bad is want] for want in (True, False))
    if not bad or not good:
        return None, None
    auc = sum((b > g) + 0.5 * (b == g) for b in bad for g in good) / len(bad) / len(good)
    ks = max(abs(sum(b <= x for b in bad) / len(bad) - sum(g <= x for g in good) / len(good)) for x, _ in rows)
    return pytest.approx(auc), pytest.approx(ks)


def test_separation_equals_all_pairs(spark):
    rng = random.Random(21)
    rows = [("hot", rng.randrange(50) / 7, rng.random() < 0.3) for _ in range(600)] + [("few", 1.0, True), ("few", 1.0, False), ("few", 3.0, False)]
    rows += [("one side", 2.0, True)] * 3
    table = spark.createDataFrame(rows + [("hot", None, True), (None, 1.0, True), ("hot", 1.0, None)], "name string, v double, bad boolean")
    found = {x.name: x for x in separation(table, "name", "v", "bad").collect()}
    for name in ("hot", "few", "one side"):
        own = [x[1:] for x in rows if x[0] == name]
        assert (found[name].auc, found[name].ks) == _all_pairs(own)
        assert found[name].bad_rows + found[name].good_rows == len(own)
    assert len(found) == 3


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_measures_and_payments_equal_their_sql(spark, data_dir, size):
    base = f"{data_dir}/{size}"
    compare(jobs.score_discrimination(spark, base), base, validation.SCORE_DISCRIMINATION_SQL)
    compare(jobs.cashflow_forecast(spark, base), base, cashflow.CASHFLOW_FORECAST_SQL)


def test_measures_of_an_empty_book(spark, data_dir):
    loans = clean_loans(tables.loan_book(spark, f"{data_dir}/sf0.001").limit(0))
    assert [tuple(x) for x in validation.score_discrimination(loans).collect()] == [(x, 0, 0, None, None) for x in sorted(validation.MEASURES)]
    assert validation.default_model_backtest(loans).count() == 0


def test_payments_follow_a_balance_month_by_month(spark):
    # Made-up loans: two alike, one without interest, one that ends before the last load, and ones that don't count.
    loans = [("1", 1200, "12%", " 36 months", "Jan-2018", "Current")] * 2 + [
        ("2", 3600, "0%", "36 months", "Mar-2017", "Current"), ("3", 999, "7.5%", " 60 months", "Jan-2010", "Current"),
        ("4", 5000, "5%", " 36 months", "Jan-2018", "Fully Paid"), (None, 5000, "5%", " 36 months", "Jan-2018", "Current"),
        ("5", 5000, "n/a", " 36 months", "Jan-2018", "Current"), ("6", 5000, "5%", "48 months", "Jan-2018", "Current"),
    ]
    schema = "id string, funded_amnt int, int_rate string, term string, issue_d string, loan_status string"
    book = spark.createDataFrame(loans, schema).selectExpr("*", "'10' as dti", "timestamp'2018-06-20 00:00:00' as loaded_at")
    due = {}
    for amount, rate, issued in ((1200, 0.01, 2018 * 12), (1200, 0.01, 2018 * 12), (3600, 0.0, 2017 * 12 + 2)):
        balance, payment = amount, amount * rate / (1 - (1 + rate) ** -36) if rate else amount / 36
        for month in range(issued + 1, issued + 37):
            interest = balance * rate
            balance -= payment - interest
            if month > 2018 * 12 + 5:
                n, p, i = due.get(month, (0, 0, 0))
                due[month] = n + 1, p + payment - interest, i + interest
    found = {x.due_month.year * 12 + x.due_month.month - 1: tuple(x)[1:] for x in cashflow.cashflow_forecast(book).collect()}
    assert found.keys() == due.keys()
    assert all(found[x] == pytest.approx(due[x]) for x in due)


HEADER = "id,loan_amnt,funded_amnt,grade,loan_status,int_rate,issue_d,addr_state,dti,fico_range_low,total_pymnt,recoveries,desc"
LOAN = "{},1000,{},A,Current,5%,Jan-2015,CA,10,700,10,0,"
CONTROL = '"Total amount funded in policy code {}: {}"'


def _delivery(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_files_with_wrong_totals_are_set_aside(spark, scratch_dir):
    files = {  # made-up deliveries
        "right.csv": [HEADER, LOAN.format(1, 900), LOAN.format("", 100), LOAN.format(1, ""), CONTROL.format(1, 600), CONTROL.format(2, 400)],
        "wrong.csv": [HEADER, LOAN.format(2, 900), CONTROL.format(1, 901)],
        "silent.csv": [HEADER, LOAN.format(3, "7.50"), "Total amount funded in policy code 1: 7.50", ""],
        "empty.csv": [HEADER],
    }
    lines = _delivery(spark, files)
    found = {x[0]: tuple(x)[1:] for x in intake.delivery_intake_run(lines, scratch_dir).collect()}
    assert found == {
        "right.csv": (3, Decimal(1000), Decimal(1000), "Accepted"), "wrong.csv": (1, Decimal(900), Decimal(901), "Rejected"),
        "silent.csv": (2, Decimal("7.50"), None, "Unchecked"), "empty.csv": (0, Decimal(0), None, "Unchecked"),
    }
    loans = spark.read.parquet(f"{scratch_dir}/loan_table")
    assert sorted(x.file_name for x in loans.collect()) == ["right.csv"] * 3 + ["silent.csv"] * 2
    assert {x.file_name for x in spark.read.parquet(f"{scratch_dir}/set_aside").collect()} == {"wrong.csv"}
    report = spark.read.parquet(f"{scratch_dir}/reports/grade_benchmark").collect()
    assert report == reports.grade_benchmark(clean_loans(loans)).collect()
    before = store.content_tag(loans)
    intake.delivery_intake_run(lines, scratch_dir)
    assert store.content_tag(spark.read.parquet(f"{scratch_dir}/loan_table")) == before


def test_unclosed_quotes_name_their_file(spark, scratch_dir):
    lines = _delivery(spark, {"good.csv": [HEADER, LOAN.format('"1"', 5)], "stray.csv": [HEADER, LOAN.format('"1', 5), LOAN.format(2, 5)]})
    with pytest.raises(ValueError, match="stray.csv hold"):
        intake.delivery_intake_run(lines, scratch_dir)
    assert store.list_names(spark, scratch_dir) == []
