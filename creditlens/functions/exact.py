"""Exact decimal arithmetic for rates, means and comparisons.

Reports round ratios and means to two decimals, half away from zero, from their exact
values.  Floating point gets halves wrong (``100 * 23 / 4000`` is 0.575 exactly but not
as a double), and Spark's decimal division keeps only a few digits once precision runs
out.  So every ratio here is computed from exact integers:

    round(x / y, 2) in hundredths = sign * ((2 * |100 x| + |y|) div (2 * |y|))

``div`` is Spark's exact integral division, which keeps the work inside whole-stage
codegen.  Inputs are scaled to ``decimal(38,0)`` integers first, so no digit is lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT38 = "decimal(38,0)"
OUT2 = "decimal(38,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_int(col, scale: int = 0) -> Column:
    """``col * 10**scale`` as an exact ``decimal(38,0)``; ``scale`` must cover col's decimals."""
    c = _col(col)
    if scale:
        c = c * F.lit(10**scale)
    return c.cast(INT38)


def _big(value: int) -> Column:
    return F.lit(value).cast(INT38)


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def round_div(num: Column, den: Column) -> Column:
    """Round the exact quotient of two ``decimal(38,0)`` integers half away from zero.

    Returns a ``long``; null when either side is null or ``den`` is zero.
    """
    den = F.when(den != 0, den)
    q = _div(F.abs(num) * 2 + F.abs(den), F.abs(den) * 2)
    return F.when((num < 0) != (den < 0), -q).otherwise(q)


def rounded(num, den, num_scale: int = 0, den_scale: int = 0, factor: int = 1) -> Column:
    """``round(factor * num / den, 2)`` computed exactly, as ``decimal(38,2)``.

    ``num_scale`` and ``den_scale`` are the number of decimals the inputs carry (for
    example 4 for a sum of ``decimal(8,4)``).  Null when the divisor is null or zero.
    """
    n = as_int(num, num_scale) * _big(factor * 100 * 10**den_scale)
    d = as_int(den, den_scale) * _big(10**num_scale)
    return (round_div(n, d).cast(INT38) / 100).cast(OUT2)


def pct(part, whole, part_scale: int = 0, whole_scale: int = 0) -> Column:
    """``round(100 * part / whole, 2)``, exact; null when ``whole`` is null or zero."""
    return rounded(part, whole, part_scale, whole_scale, factor=100)


def mean2(total, count, scale: int = 0) -> Column:
    """Mean from a sum with ``scale`` decimals and a non-null count, rounded exactly."""
    return rounded(total, count, num_scale=scale)


def round_amount(amount, scale: int) -> Column:
    """Round a decimal with ``scale`` decimals to cents, half away from zero."""
    return rounded(amount, F.lit(1), num_scale=scale)


def ratio_gt(k1, n1, k2, n2) -> Column:
    """Exact ``k1 / n1 > k2 / n2`` for positive divisors, by cross-multiplication."""
    return as_int(k1) * as_int(n2) > as_int(k2) * as_int(n1)


def rate_keys(k, n) -> tuple[Column, Column]:
    """Two ``long`` sort keys whose order is the exact order of ``k / n`` for ``0 <= k <= n``.

    The first key is the first 18 decimals of the ratio and the second the next 18, so
    distinct ratios of groups of up to 10**18 rows never collide and equal ratios tie.
    """
    scale = _big(10**18)
    kk, nn = as_int(k), as_int(n)
    hi = _div(kk * scale, nn)
    lo = _div((kk * scale % nn) * scale, nn)
    return hi, lo


def rounded_fraction(num, den, factor_digits: int = 0) -> Column:
    """``round(10**factor_digits * num / den, 2)`` for ``0 <= num`` and ``den > 0`` of any size.

    Long division digit by digit keeps every intermediate below ``10 * den``, so squares
    of large sums (as in a concentration index) never overflow 38 digits.
    """
    n, d = as_int(num), as_int(den)
    d = F.when(d > 0, d)
    q = _div(n, d)
    r = n % d
    for _ in range(factor_digits + 2):
        t = r * 10
        q = q * 10 + _div(t, d)
        r = t % d
    q = q + F.when(r * 2 >= d, 1).otherwise(0)
    return (q.cast(INT38) / 100).cast(OUT2)
