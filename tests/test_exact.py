"""Exact rounding and comparison helpers against Python's Fraction arithmetic."""

import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from creditlens.functions import exact


def _half_away(q: Fraction) -> Decimal:
    """Round a fraction to two decimals, half away from zero."""
    sign = -1 if q < 0 else 1
    hundredths = int(abs(q) * 100 + Fraction(1, 2))
    return (Decimal(sign * hundredths) / 100).quantize(Decimal("0.01"))


def _cases():
    rnd = random.Random(7)
    cases = [(23, 4000), (23, 160), (1, 8), (-1, 8), (5, 2000), (-5, 2000), (0, 7), (7, 0), (2, 3), (-2, 3)]
    for _ in range(400):
        cases.append((rnd.randint(-10**6, 10**6), rnd.randint(1, 10**5)))
    for _ in range(100):
        d = rnd.randint(1, 500) * 2
        cases.append((rnd.randint(-500, 500) * d // 2 + d // 2, d * 100))
    return cases


def test_pct_matches_fractions(spark):
    cases = _cases()
    df = spark.createDataFrame(cases, "n long, d long").select("n", "d", exact.pct("n", "d").alias("p"))
    for n, d, p in df.collect():
        if d == 0:
            assert p is None
            continue
        assert p == _half_away(Fraction(100 * n, d)).quantize(Decimal("0.01")), (n, d, p)


def test_rounded_with_scales(spark):
    rows = [(Decimal("20.0050"), 1), (Decimal("-20.0050"), 1), (Decimal("1.2345"), 3), (Decimal("0.0049"), 1)]
    df = spark.createDataFrame(rows, "s decimal(18,4), c long").select(exact.mean2(F.col("s"), F.col("c"), 4).alias("m"))
    assert [r.m for r in df.collect()] == [Decimal("20.01"), Decimal("-20.01"), Decimal("0.41"), Decimal("0.00")]


def test_ratio_gt_and_rate_keys_order_exactly(spark):
    rnd = random.Random(3)
    pairs = [(rnd.randint(0, 1000), rnd.randint(1000, 2000)) for _ in range(200)]
    pairs += [(1, 3), (2, 6), (333333333, 999999999), (333333334, 1000000002)]
    df = spark.createDataFrame(pairs, "k long, n long")
    hi, lo = exact.rate_keys(F.col("k"), F.col("n"))
    got = [(r.k, r.n) for r in df.orderBy(hi.desc(), lo.desc(), "k", "n").collect()]
    expected = sorted(pairs, key=lambda p: (-Fraction(p[0], p[1]), p[0], p[1]))
    assert [Fraction(k, n) for k, n in got] == [Fraction(k, n) for k, n in expected]
    a, b = (1, 3), (2, 6)
    one = spark.createDataFrame([(*a, *b)], "k1 long, n1 long, k2 long, n2 long")
    assert one.select(exact.ratio_gt("k1", "n1", "k2", "n2")).first()[0] is False


def test_rounded_fraction_handles_huge_operands(spark):
    big = 10**17
    rows = [(big * big // 3, big * big), (big * big // 2, big * big), (1, 8 * 10**4)]
    df = spark.createDataFrame([(str(a), str(b)) for a, b in rows], "a string, b string")
    out = df.select(exact.rounded_fraction(F.col("a").cast("decimal(38,0)"), F.col("b").cast("decimal(38,0)"), 4))
    got = [r[0] for r in out.collect()]
    want = [_half_away(Fraction(10**4 * a, b)).quantize(Decimal("0.01")) for a, b in rows]
    assert got == want
