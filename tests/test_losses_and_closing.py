"""Loss figures, returns, collections and the month-end close against their SQL and brute-force answers."""

import datetime as dt
import itertools
import random
from decimal import Decimal
from statistics import NormalDist

import pytest

from creditlens import jobs
from creditlens.plans import closing, losses, servicing
from creditlens.plans.clean import clean_loans
from creditlens.sources import store, tables
from tests.oracle import compare

CASES = [
    (jobs.expected_credit_loss, losses.EXPECTED_CREDIT_LOSS_SQL),
    (jobs.collections_worklist, servicing.COLLECTIONS_WORKLIST_SQL),
    (jobs.vintage_loss_projection, servicing.VINTAGE_LOSS_PROJECTION_SQL),
    (jobs.month_end_close, closing.MONTH_END_CLOSE_SQL),
]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, size, job, sql):
    base = f"{data_dir}/{size}"
    compare(job(spark, base), base, sql)


BOOK = (
    "id string, grade string, loan_status string, loan_amnt decimal(18,2), funded_amnt decimal(18,2), total_pymnt decimal(24,8), "
    "recoveries decimal(24,8), issue_d string, last_pymnt_d string, loaded_at timestamp, int_rate string, dti string, addr_state string, fico_range_low int"
)
FEED = "event_id long, loan_id string, loan_status string, total_pymnt decimal(24,8), recoveries decimal(24,8), event_time timestamp, received_at timestamp"


def _loan(loan, grade, status, amount=100, paid=0, recovered=0, issued="Jan-2018", last="Feb-2018", loaded="2018-01-10"):
    number = lambda x: None if x is None else Decimal(str(x))
    return loan, grade, status, number(amount), number(amount), number(paid), number(recovered), issued, last, _utc(loaded), "5%", "10", "CA", 700


def _utc(day):
    return dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)


def _event(number, loan, status, happened, received=None, paid=None):
    return number, loan, status, paid, None, _utc(happened), _utc(received or happened)


# ---------------------------------------------------------------- loss distribution


def _exact_distribution(open_loans, rates, correlation=0.15, steps=4000):
    """Probability of every possible total loss: all sets of defaults in each of many even steps of the economy."""
    normal, found = NormalDist(), {}
    for i in range(steps):
        economy = normal.inv_cdf((i + 0.5) / steps)
        chance = [normal.cdf((normal.inv_cdf(p) + correlation**0.5 * economy) / (1 - correlation) ** 0.5) for p in rates]
        for defaults in itertools.product((0, 1), repeat=len(rates)):
            p = 1 / steps
            for d, c in zip(defaults, chance):
                p *= c if d else 1 - c
            total = round(sum(x for x, d in zip(open_loans, defaults) if d), 6)
            found[total] = found.get(total, 0) + p
    return found


def _assert_levels(rows, distribution):
    for level, loss, _ in rows:
        slack = (1 - level) / 5
        assert sum(p for x, p in distribution.items() if x <= loss + 1e-6) >= level - slack
        assert sum(p for x, p in distribution.items() if x < loss - 1e-6) <= level + slack


def test_losses_of_few_loans_equal_every_combination(spark):
    # Made-up loans: one in four of grade A and half of grade B defaulted and recovered a fifth; B holds an overpaid loan.
    rows = [_loan(f"a{i}", "A", "Charged Off" if i == 0 else "Fully Paid", 100, 0, 20) for i in range(4)]
    rows += [_loan(f"b{i}", "B", "Default" if i == 0 else "Fully Paid", 100, 0, 20) for i in range(2)]
    rows += [_loan("1", "A", "Current", 1000, 250), _loan("2", "A", "In Grace Period", 300, 100), _loan("3", "B", "Current", 90, 100)]
    rows += [_loan("4", "B", "Late (16-30 days)", 500, 0), _loan("5", "B", "Current", 500, None), _loan("6", "C", "Current", 500, 0)]
    found = losses.portfolio_loss_distribution(clean_loans(spark.createDataFrame(rows, BOOK))).collect()
    assert [x.level for x in found] == list(losses.LEVELS)
    assert [x.expected_loss for x in found] == pytest.approx([0.25 * 0.8 * 950 + 0.5 * 0.8 * 490] * 4)
    _assert_levels(found, _exact_distribution([600, 160, -8, 400], [0.25, 0.25, 0.5, 0.5]))


def test_loans_drawn_together_match_loans_drawn_one_by_one(spark, data_dir):
    loans = clean_loans(tables.loan_book(spark, f"{data_dir}/sf0.01"))
    few = [x.loss for x in losses.portfolio_loss_distribution(loans, singles=10, scenarios=1 << 16).collect()]
    most = [x.loss for x in losses.portfolio_loss_distribution(loans, singles=3000, scenarios=1 << 16).collect()]
    assert few == pytest.approx(most, rel=0.01)
    assert few == sorted(few)


def test_grades_that_always_or_never_default(spark):
    rows = [_loan("1", "A", "Fully Paid"), _loan("2", "A", "Charged Off", 100, 0, 0), _loan("3", "B", "Charged Off", 100, 0, 50), _loan("4", "B", "Current", 80, 20)]
    found = losses.portfolio_loss_distribution(clean_loans(spark.createDataFrame(rows, BOOK))).collect()
    assert [tuple(x)[1:] for x in found] == [(30.0, 30.0)] * 4
    assert losses.portfolio_loss_distribution(clean_loans(spark.createDataFrame(rows[:3], BOOK))).count() == 0
    assert losses.portfolio_loss_distribution(clean_loans(spark.createDataFrame([], BOOK))).count() == 0


def test_expected_loss_with_unknown_parts(spark):
    rows = [_loan("1", "A", "Fully Paid"), _loan("2", "A", "Current", 100, 40), _loan("3", "B", "Current"), _loan("4", "C", "Fully Paid")]
    rows += [_loan("5", "D", "Default", 100, 0, 25), _loan("6", "D", "Current", 100, None), _loan("7", "E", "Fully Paid"), _loan("8", "E", "Current", 1, None)]
    found = [tuple(x) for x in losses.expected_credit_loss(clean_loans(spark.createDataFrame(rows, BOOK))).collect()]
    assert found == [
        ("A", 1, 0.0, None, Decimal(60), 0.0), ("B", 1, None, None, Decimal(100), None),
        ("D", 1, 1.0, 0.75, None, None), ("E", 1, 0.0, None, None, None),
    ]


# ---------------------------------------------------------------- returns


def test_returns_discount_every_payment_to_zero(spark):
    rng = random.Random(5)
    month = lambda i: f"{'Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec'.split()[i % 12]}-{2010 + i // 12}"
    rows, flows = [], {}
    for i in range(300):  # made-up loans; grade G gets almost nothing back
        grade, start, length = "ABG"[i % 3], rng.randrange(60), rng.randrange(-1, 60)
        amount, paid, recovered = rng.randrange(1000, 5000), rng.randrange(900, 6000), rng.choice([0, 0, 300, None])
        if grade == "G":
            paid, recovered = (1, None) if i == 2 else (0, None)
        rows.append(_loan(str(i), grade, rng.choice(["Fully Paid", "Default"]), amount, paid, recovered, month(start + 12), month(start + length + 12)))
        n, own = max(length, 1), flows.setdefault(grade, [0.0] * 61)
        own[0] -= amount
        for k in range(1, n + 1):
            own[k] += paid / n
        own[n] += recovered or 0
    rows += [_loan("x", "C", "Fully Paid", 100, 0), _loan("y", "A", "Current", 9, 9), _loan("z", "A", "Default", 9, 9, 0, "Jan-2018", "n/a"), _loan("n", "A", "Default", 9, -9)]
    found = {x.grade: x for x in losses.realised_return(spark.createDataFrame(rows, BOOK)).collect()}
    assert found.keys() == {"A", "B", "C", "G"} and found["C"].annual_return_pct is None
    for grade, own in flows.items():
        rate = found[grade].annual_return_pct / 1200
        assert rate > -1 and found[grade].loans == 100
        assert sum(x / (1 + rate) ** k for k, x in enumerate(own)) == pytest.approx(0, abs=1e-6 * -own[0])
        assert float(found[grade].received - found[grade].paid_out) == pytest.approx(sum(own))


# ---------------------------------------------------------------- collections


def test_late_spells(spark):
    deep, early = servicing.LATE_STATUSES
    book = [_loan("1", "A", "Current", 1000, 1), _loan("2", "A", deep, 100, "30.005"), _loan("3", "A", early), _loan("4", "A", early, 100, None), _loan(None, "A", deep)]
    events = [  # made-up events: loan 1 is late twice, the second time at two levels; loan 3 has recovered
        _event(1, "1", early, "2018-02-01"), _event(2, "1", "Current", "2018-03-01"), _event(3, "1", early, "2018-04-01"),
        _event(4, "1", deep, "2018-05-01", paid=Decimal(1200)), _event(4, "1", deep, "2018-05-01", paid=Decimal(1200)),
        _event(5, "3", early, "2018-04-01"), _event(6, "3", "Current", "2018-05-01"), _event(7, "9", deep, "2018-05-01"), _event(8, "1", None, "2018-06-01"),
    ]
    found = servicing.collections_worklist(spark.createDataFrame(book, BOOK), spark.createDataFrame(events, FEED))
    rows = {x.id: tuple(x)[1:] for x in found.selectExpr("id", "npa_bucket", "cast(late_since as string)", "earlier_spells", "outstanding").collect()}
    assert rows == {
        "1": ("Doubtful", "2018-04-01 00:00:00", 1, Decimal(-200)), "2": ("Doubtful", None, 0, Decimal("70.00")), "4": ("Substandard", None, 0, None),
    }


# ---------------------------------------------------------------- month-end close


def test_closed_months_stay_and_restated_ones_follow(spark, scratch_dir):
    book = [_loan("1", "A", "Current"), _loan("2", "A", "Current"), _loan("1", "B", "Current", loaded="2018-03-05"), _loan("3", "A", "Default", loaded="2018-03-05")]
    events = [_event(1, "2", "Charged Off", "2018-01-30", "2018-02-02")]  # known only after January was closed
    close = lambda b, e, day: [
        (x.close_month.month, x.grade, x.loans, x.charged_off, x.restated_charged_off, float(x.restated_rate_pct))
        for x in closing.month_end_close(spark.createDataFrame(b, BOOK), spark.createDataFrame(e, FEED), scratch_dir, dt.date.fromisoformat(day)).collect()
    ]
    january = (1, "A", 2, 0, 1, 50.0)
    assert close(book[:2], events, "2018-01-31") == []
    assert close(book, events, "2018-03-31") == [january]  # March has not ended
    march = [(3, "A", 2, 2, 2, 100.0), (3, "B", 1, 0, 0, 0.0)]
    assert close(book, events, "2018-04-01") == [january, *march]
    written = store.content_tag(spark.read.parquet(f"{scratch_dir}/closed"))
    late = [*events, _event(2, "1", "Default", "2018-01-31", "2018-05-02")]
    assert close(book, late, "2018-06-01") == [(1, "A", 2, 0, 2, 100.0), march[0], (3, "B", 1, 0, 1, 100.0)]
    assert store.content_tag(spark.read.parquet(f"{scratch_dir}/closed")) == written


def test_empty_tables(spark, scratch_dir):
    book, feed = spark.createDataFrame([], BOOK), spark.createDataFrame([], FEED)
    assert closing.month_end_close(book, feed, scratch_dir).count() == 0
    for job in (servicing.collections_worklist, servicing.vintage_loss_projection):
        assert job(book, feed).count() == 0
    assert losses.realised_return(book).count() == losses.expected_credit_loss(clean_loans(book)).count() == 0
