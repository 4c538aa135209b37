"""Segment summaries, pooled benchmarks, ranks and trends.

Every report in this package follows one shape: aggregate loan rows per segment (a
partial hash aggregate on each task, then one shuffle of per-task subtotals), then run
windows over the few aggregated rows.  Windows never run over loan rows, so a segment
holding a third of the book costs no more than any other.

Aggregated frames carry exact integer counts ``n`` (rows) and ``k`` (charge-offs) plus
``sum_<col>`` / ``cnt_<col>`` pairs for means, so every rate and mean can be rounded
once, exactly, on output.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import exact, rules

# Decimals carried by the columns that reports average or sum.
SCALES = {
    "int_rate_clean": 4,
    "dti_clean": 4,
    "fico_range_low": 0,
    "loan_amnt": 2,
    "funded_amnt": 2,
    "annual_inc": 2,
    "total_pymnt": 8,
    "recoveries": 8,
}


def _cols(keys) -> list:
    return [keys] if isinstance(keys, (str, Column)) else list(keys)


def summarize(
    df: DataFrame,
    keys,
    means: Iterable[str] = (),
    sums: Iterable[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Rows ``n``, charge-offs ``k``, mean inputs and sums per segment."""
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(rules.charge_off_flag()).cast("long").alias("k")]
    for c in means:
        aggs += [F.sum(c).alias(f"sum_{c}"), F.count(c).alias(f"cnt_{c}")]
    for c in sums:
        if c not in means:
            aggs.append(F.sum(c).alias(f"sum_{c}"))
    return df.groupBy(*_cols(keys)).agg(*aggs, *extra)


def mean_of(c: str) -> Column:
    """Exactly rounded mean of column ``c`` from its ``sum_``/``cnt_`` pair."""
    return exact.mean2(F.col(f"sum_{c}"), F.col(f"cnt_{c}"), SCALES[c])


def total_of(c: str) -> Column:
    """Exactly rounded sum of column ``c``, as ``decimal(38,2)``."""
    return exact.round_amount(F.col(f"sum_{c}"), SCALES[c])


def rate(k="k", n="n") -> Column:
    """Charge-off rate in percent, exactly rounded."""
    return exact.pct(k, n)


def with_pooled(df: DataFrame, partition=(), k="k", n="n", prefix="pool_") -> DataFrame:
    """Add the pooled counts of all segments (of the same partition) to every segment."""
    w = Window.partitionBy(*_cols(partition))
    return df.withColumn(f"{prefix}k", F.sum(k).over(w)).withColumn(f"{prefix}n", F.sum(n).over(w))


def above_pooled(k="k", n="n", pk="pool_k", pn="pool_n") -> Column:
    """True when the segment's exact rate is strictly above the pooled one."""
    return exact.ratio_gt(F.col(k), F.col(n), F.col(pk), F.col(pn))


def rate_rank(partition=(), k="k", n="n") -> Column:
    """1 + segments with a strictly higher exact rate; ties share a rank."""
    hi, lo = exact.rate_keys(F.col(k), F.col(n))
    return F.rank().over(Window.partitionBy(*_cols(partition)).orderBy(hi.desc(), lo.desc()))


def amount_rank(amount: str, partition=()) -> Column:
    """1 + segments with strictly more of ``amount`` (nulls last); ties share a rank."""
    return F.rank().over(Window.partitionBy(*_cols(partition)).orderBy(F.desc_nulls_last(amount)))


def with_trend(df: DataFrame, order: str, value: str = "k", partition=(), rows: int = 3) -> DataFrame:
    """Trailing mean over ``rows`` rows (not calendar periods), previous value and change.

    Adds ``roll_sum``/``roll_cnt`` (mean inputs over this row and up to ``rows - 1``
    preceding rows, nulls skipped) and ``prev`` (the preceding row's value).
    """
    w = Window.partitionBy(*_cols(partition)).orderBy(order)
    frame = w.rowsBetween(-(rows - 1), Window.currentRow)
    return (
        df.withColumn("roll_sum", F.sum(value).over(frame))
        .withColumn("roll_cnt", F.count(value).over(frame))
        .withColumn("prev", F.lag(value, 1).over(w))
    )


def change_pct(value: str, prev: str = "prev", scale: int = 0) -> Column:
    """``100 * (value - prev) / prev``, exact; null when prev is null or zero."""
    return exact.rounded(F.col(value) - F.col(prev), F.col(prev), scale, scale, factor=100)


def with_cumulative(df: DataFrame, order: str, cols=("k", "n"), partition=()) -> DataFrame:
    """Running totals ``cum_<col>`` from the lowest ``order`` value up."""
    w = Window.partitionBy(*_cols(partition)).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    for c in cols:
        df = df.withColumn(f"cum_{c}", F.sum(c).over(w))
    return df


def segment_benchmark(loans: DataFrame, key: str, rate_name: str = "portfolio_rate_pct") -> DataFrame:
    """Charge-off rate and mean interest per ``key`` value against the pooled rate.

    Every row of ``loans`` is in the population; a null key is its own segment.
    """
    g = with_pooled(summarize(loans, key, means=["int_rate_clean"]))
    return g.select(
        F.col(key),
        F.col("n").alias("total_loans"),
        F.col("k").alias("charged_off_count"),
        rate().alias("charge_off_rate_pct"),
        mean_of("int_rate_clean").alias("avg_int_rate"),
        rate("pool_k", "pool_n").alias(rate_name),
        rules.benchmark_flag(above_pooled()).alias("benchmark_flag"),
    ).orderBy(F.desc("charge_off_rate_pct"), F.asc_nulls_first(key))


def band_curve(loans: DataFrame, band: Column, band_name: str = "band_low") -> DataFrame:
    """Charge-off rate per band with the cumulative rate from the lowest band up."""
    g = summarize(loans.withColumn(band_name, band), band_name, means=["int_rate_clean"])
    g = with_cumulative(g, band_name)
    return g.select(
        F.col(band_name),
        F.col("n").alias("total_loans"),
        F.col("k").alias("charged_off_count"),
        rate().alias("charge_off_rate_pct"),
        mean_of("int_rate_clean").alias("avg_int_rate"),
        rate("cum_k", "cum_n").alias("cumulative_rate_pct"),
    ).orderBy(band_name)


def floor_band(col: str, width, type_: str) -> Column:
    """Largest multiple of ``width`` not above the value, in ``type_``."""
    c = F.col(col)
    return (F.floor(c / F.lit(width)) * F.lit(width)).cast(type_)
