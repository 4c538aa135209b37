"""Models, projections, sketches and sampling against brute-force answers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.functions import parsing
from creditlens.plans import approx, feed
from creditlens.plans.clean import clean_loans, parsed_loans
from creditlens.sources import tables


@pytest.fixture(scope="module")
def loans(spark, data_dir):
    return clean_loans(tables.loan_book(spark, f"{data_dir}/sf0.01")).cache()


def _newton(x, y, iters=50):
    """Unpenalised logistic regression by Newton-Raphson (the brute-force reference)."""
    X = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ b))
        grad = X.T @ (y - p)
        hess = X.T @ (X * (p * (1 - p))[:, None])
        b = b + np.linalg.solve(hess, grad)
    return b


def test_markov_projection_matches_matrix_powers(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    book, fd = tables.loan_book(spark, base), tables.status_feed(spark, base)
    got = {(r.step, r.loan_status): r.share for r in feed.status_markov_projection(book, fd).collect()}
    t = [(r.from_status, r.to_status, r.transitions) for r in feed.transitions(fd).collect()]
    start = clean_loans(book).where(F.col("loan_status").isNotNull()).groupBy("loan_status").count().collect()
    states = sorted({a for a, _, _ in t} | {b for _, b, _ in t} | {r[0] for r in start})
    ix = {s: i for i, s in enumerate(states)}
    P = np.zeros((len(states), len(states)))
    for a, b, c in t:
        P[ix[a], ix[b]] += c
    for i in range(len(states)):
        P[i] = P[i] / P[i].sum() if P[i].sum() else np.eye(len(states))[i]
    v = np.zeros(len(states))
    for s, c in start:
        v[ix[s]] = c
    v = v / v.sum()
    for k in range(1, 13):
        v = v @ P
        for s in states:
            if v[ix[s]] > 1e-15:
                assert got[(k, s)] == pytest.approx(v[ix[s]], rel=1e-9, abs=1e-12)


def test_approx_distinct_within_five_percent(spark, data_dir):
    parsed = parsed_loans(tables.loan_book(spark, f"{data_dir}/sf0.1"))
    got = approx.approx_distinct_borrowers_by_state(parsed)
    pop = parsed.where(F.col("addr_state").isNotNull() & F.col("member_id").isNotNull())
    exact = pop.groupBy("addr_state").agg(F.count_distinct("member_id").alias("e"), F.count("*").alias("n"))
    for r in got.join(exact, "addr_state").collect():
        assert abs(r.approx_borrowers - r.e) <= 0.05 * r.e
        assert r.loans == r.n


def test_approx_quantiles_rank_bound(spark, loans):
    got = {r.grade: r for r in approx.approx_quantiles_by_grade(loans).collect()}
    for grade in ("A", "D", "G"):
        rows = loans.where(F.col("grade") == grade)
        for col, name in (("dti_clean", "dti"), ("fico_range_low", "fico")):
            values = sorted(float(r[0]) for r in rows.select(col).where(F.col(col).isNotNull()).collect())
            n = len(values)
            for q, field in ((0.5, f"p50_{name}"), (0.9, f"p90_{name}")):
                v = getattr(got[grade], field)
                lo = values.index(v) + 1
                hi = n - values[::-1].index(v)
                target = math.ceil(q * n)
                assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_titles(spark, data_dir):
    parsed = parsed_loans(tables.loan_book(spark, f"{data_dir}/sf0.01"))
    got = {r.title_key: r.approx_loans for r in approx.approx_top_emp_titles(parsed).collect()}
    keys = parsed.select(parsing.title_key("emp_title").alias("t")).where(F.col("t").isNotNull())
    counts = dict((r.t, r["count"]) for r in keys.groupBy("t").count().collect())
    n = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[19]
    assert len(got) == 20
    for key, c in counts.items():
        if c > c20 + 0.002 * n:
            assert key in got
        if c < c20 - 0.002 * n:
            assert key not in got
    for key, v in got.items():
        assert abs(v - counts[key]) <= 0.001 * n


def test_stratified_sample_bounds_and_reproducible(spark, data_dir):
    loans = clean_loans(tables.loan_book(spark, f"{data_dir}/sf0.1"))
    a = approx.stratified_loan_sample(loans, 0.01, seed=11)
    b = approx.stratified_loan_sample(loans, 0.01, seed=11)
    def key(r):
        return tuple(str(v) for v in r)

    assert sorted(a.collect(), key=key) == sorted(b.collect(), key=key)
    sizes = dict(a.groupBy("grade").count().collect())
    for grade, n in loans.groupBy("grade").count().collect():
        if grade in ("A", "B", "C", "D", "E", "F", "G"):
            k = sizes.get(grade, 0)
            assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1


def test_sample_does_not_depend_on_file_splits(spark, data_dir):
    drawn = []
    for size in ("128m", "64k"):
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            loans = clean_loans(tables.loan_book(spark, f"{data_dir}/sf0.01"))
            drawn.append(sorted(map(str, approx.stratified_loan_sample(loans, 0.1).collect())))
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert drawn[0] == drawn[1] and 700 < len(drawn[0]) < 1300
