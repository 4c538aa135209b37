"""Portfolio breakdowns beyond the six core reports.

Benchmarks by borrower attribute, band curves, grids, per-group trends, rollups and
concentration measures.  All are one aggregation of loan rows into segments (partial
aggregation before the shuffle), followed by windows over the segments only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import exact, parsing, rules
from creditlens.operators import segments as seg
from creditlens.plans import reports
from creditlens.plans import sqltext as sq


# ---------------------------------------------------------------- attribute benchmarks


def subgrade_benchmark(parsed: DataFrame) -> DataFrame:
    """Charge-off rate per sub-grade against the pooled rate of all sub-graded loans."""
    return seg.segment_benchmark(parsed.where(F.col("sub_grade").isNotNull()), "sub_grade")


def purpose_benchmark(parsed: DataFrame) -> DataFrame:
    """Charge-off rate and pricing per stated loan purpose against the pooled rate."""
    return seg.segment_benchmark(parsed, "purpose")


def term_benchmark(parsed: DataFrame) -> DataFrame:
    """Charge-off rate and pricing per loan term (text as stored) against the pooled rate."""
    return seg.segment_benchmark(parsed, "term")


def home_ownership_benchmark(parsed: DataFrame) -> DataFrame:
    """Charge-off rate and pricing by home ownership against the pooled rate."""
    return seg.segment_benchmark(parsed, "home_ownership")


def emp_length_benchmark(parsed: DataFrame) -> DataFrame:
    """Charge-off rate and pricing by employment length against the pooled rate."""
    return seg.segment_benchmark(parsed, "emp_length")


def pricing_gap_by_grade(loans: DataFrame, grades=rules.GRADES) -> DataFrame:
    """Mean interest rate minus charge-off rate per grade; negative means underpriced."""
    g = seg.summarize(loans.where(F.col("grade").isin(*grades)), "grade", means=["int_rate_clean"])
    s = exact.as_int(F.col("sum_int_rate_clean"), 4)
    c, k, n = (exact.as_int(F.col(x)) for x in ("cnt_int_rate_clean", "k", "n"))
    # gap = s / (10^4 c) - 100 k / n = (s n - 10^6 k c) / (10^4 c n)
    gap_num = s * n - exact._big(10**6) * k * c
    gap_den = F.when(c > 0, exact._big(10**4) * c * n)
    return g.select(
        "grade",
        F.col("n").alias("total_loans"),
        seg.mean_of("int_rate_clean").alias("avg_int_rate"),
        seg.rate().alias("charge_off_rate_pct"),
        exact.rounded(gap_num, gap_den).alias("pricing_gap_pp"),
        F.when(c > 0, gap_num < 0).alias("underpriced"),
    ).orderBy("grade")


# 97.5th percentile of the standard normal distribution (two-sided 95 % interval).
WILSON_Z = 1.959964


def grade_rate_intervals(loans: DataFrame, grades=rules.GRADES, z: float = WILSON_Z) -> DataFrame:
    """Charge-off rate per grade with its Wilson score 95 % confidence interval.

    ``separated_from_pooled`` tells whether the pooled rate lies outside the interval,
    that is whether the grade differs from the book by more than noise.
    """
    g = seg.with_pooled(seg.summarize(loans.where(F.col("grade").isin(*grades)), "grade"))
    n, k = F.col("n").cast("double"), F.col("k").cast("double")
    p = k / n
    z2 = z * z
    centre = (p + z2 / (2 * n)) / (1 + z2 / n)
    half = z * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n)) / (1 + z2 / n)
    lower = F.greatest(F.lit(0.0), 100 * (centre - half))
    upper = F.least(F.lit(100.0), 100 * (centre + half))
    pooled = 100 * F.col("pool_k").cast("double") / F.col("pool_n").cast("double")
    out = g.select(
        "grade",
        "n",
        "k",
        (100 * p).alias("rate_pct"),
        F.least(lower, 100 * p).alias("lower_pct"),
        F.greatest(upper, 100 * p).alias("upper_pct"),
        pooled.alias("_pooled"),
    )
    return out.withColumn(
        "separated_from_pooled", (F.col("_pooled") < F.col("lower_pct")) | (F.col("_pooled") > F.col("upper_pct"))
    ).drop("_pooled").orderBy("grade")


# ---------------------------------------------------------------- exposure


def exposure_by_status(loans: DataFrame) -> DataFrame:
    """Funding and payments per current loan status with each status's funding share."""
    g = seg.summarize(loans, "loan_status", sums=["funded_amnt", "total_pymnt"])
    g = g.withColumn("all_funded", F.sum("sum_funded_amnt").over(Window.partitionBy()))
    return g.select(
        "loan_status",
        F.col("n").alias("total_loans"),
        seg.total_of("funded_amnt").alias("total_funded_amnt"),
        seg.total_of("total_pymnt").alias("total_paid"),
        exact.pct("sum_funded_amnt", "all_funded", 2, 2).alias("funded_share_pct"),
        rules.is_charge_off("loan_status").alias("is_charge_off"),
    ).orderBy(F.desc_nulls_last("total_funded_amnt"), F.asc_nulls_first("loan_status"))


def payment_progress_by_vintage(loans: DataFrame) -> DataFrame:
    """Share of each issue year's funding already paid back (payments over funding)."""
    pop = loans.where(F.col("vintage_year").isNotNull())
    both = F.col("funded_amnt").isNotNull() & F.col("total_pymnt").isNotNull()
    g = pop.groupBy("vintage_year").agg(
        F.sum("funded_amnt").alias("f"),
        F.sum("total_pymnt").alias("p"),
        F.sum("recoveries").alias("r"),
        F.sum(F.when(both, F.col("total_pymnt"))).alias("pb"),
        F.sum(F.when(both, F.col("funded_amnt"))).alias("fb"),
    )
    return g.select(
        "vintage_year",
        exact.round_amount("f", 2).alias("total_funded_amnt"),
        exact.round_amount("p", 8).alias("total_paid"),
        exact.round_amount("r", 8).alias("total_recoveries"),
        exact.pct("pb", "fb", 8, 2).alias("paid_ratio_pct"),
    ).orderBy("vintage_year")


def vintage_loss_severity(loans: DataFrame) -> DataFrame:
    """Loss given default per issue year.

    Over charged-off loans of each vintage: their funding, recoveries, unrecovered
    principal (funding not paid back, never below zero) and, as shares of funding, the
    loss severity and the recovery rate.  Shares use only loans carrying both amounts.
    """
    co = loans.where(rules.charge_off_filter() & F.col("vintage_year").isNotNull())
    loss = F.greatest(F.col("funded_amnt") - F.col("total_pymnt"), F.lit(0))
    paid = F.col("funded_amnt").isNotNull() & F.col("total_pymnt").isNotNull()
    recovered = F.col("funded_amnt").isNotNull() & F.col("recoveries").isNotNull()
    g = co.groupBy("vintage_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("funded_amnt").alias("f"),
        F.sum("recoveries").alias("r"),
        F.sum(F.when(paid, loss)).alias("l"),
        F.sum(F.when(paid, F.col("funded_amnt"))).alias("fl"),
        F.sum(F.when(recovered, F.col("recoveries"))).alias("rr"),
        F.sum(F.when(recovered, F.col("funded_amnt"))).alias("fr"),
    )
    return g.select(
        "vintage_year",
        F.col("n").alias("charged_off_loans"),
        exact.round_amount("f", 2).alias("total_funded_amnt"),
        exact.round_amount("r", 8).alias("total_recoveries"),
        exact.round_amount("l", 8).alias("unrecovered_principal"),
        exact.pct("l", "fl", 8, 2).alias("loss_severity_pct"),
        exact.pct("rr", "fr", 8, 2).alias("recovery_rate_pct"),
    ).orderBy("vintage_year")


# ---------------------------------------------------------------- band curves


def fico_band_curve(loans: DataFrame, width: int = 20) -> DataFrame:
    """Charge-off rate per credit-score band, with the cumulative rate from the lowest band."""
    pop = loans.where(F.col("fico_range_low").isNotNull())
    return seg.band_curve(pop, seg.floor_band("fico_range_low", width, "int"))


def dti_band_curve(loans: DataFrame, width: int = 5) -> DataFrame:
    """Charge-off rate per DTI band (negatives fall below 0), with the cumulative rate."""
    pop = loans.where(F.col("dti_clean").isNotNull())
    return seg.band_curve(pop, seg.floor_band("dti_clean", width, "decimal(10,4)"))


def int_rate_band_curve(loans: DataFrame, width: int = 2) -> DataFrame:
    """Charge-off rate per interest-rate band, with the cumulative rate."""
    pop = loans.where(F.col("int_rate_clean").isNotNull())
    return seg.band_curve(pop, seg.floor_band("int_rate_clean", width, "decimal(8,4)"))


def income_band_curve(parsed: DataFrame, width: int = 25000, top: int = 250000) -> DataFrame:
    """Charge-off rate per stated-income band; incomes from ``top`` up share one band."""
    pop = parsed.where(F.col("annual_inc").isNotNull())
    band = F.least(seg.floor_band("annual_inc", width, "decimal(18,2)"), F.lit(top).cast("decimal(18,2)"))
    g = seg.summarize(pop.withColumn("income_band_low", band), "income_band_low", means=["loan_amnt"])
    return g.select(
        "income_band_low",
        F.col("n").alias("loans"),
        F.col("k").alias("charged_off_count"),
        seg.rate().alias("charge_off_rate_pct"),
        seg.mean_of("loan_amnt").alias("avg_loan_amnt"),
    ).orderBy("income_band_low")


def fico_dti_grid(loans: DataFrame, fico_width: int = 20, dti_width: int = 5) -> DataFrame:
    """Charge-off rate on a credit-score x DTI band grid, the surface behind the tiers."""
    pop = loans.where(F.col("fico_range_low").isNotNull() & F.col("dti_clean").isNotNull())
    pop = pop.withColumn("fico_band", seg.floor_band("fico_range_low", fico_width, "int")).withColumn(
        "dti_band", seg.floor_band("dti_clean", dti_width, "decimal(10,4)")
    )
    g = seg.summarize(pop, ["fico_band", "dti_band"], means=["int_rate_clean"])
    return g.select(
        "fico_band",
        "dti_band",
        F.col("n").alias("total_loans"),
        F.col("k").alias("charged_off_count"),
        seg.rate().alias("charge_off_rate_pct"),
        seg.mean_of("int_rate_clean").alias("avg_int_rate"),
        rules.risk_tier("fico_band", "dti_band").alias("risk_tier"),
    ).orderBy("fico_band", "dti_band")


# ---------------------------------------------------------------- cross tabs


def grade_vintage_matrix(loans: DataFrame, grades=rules.GRADES) -> DataFrame:
    """Charge-off rate per (issue year, grade) cell, with the cell's rank within its year."""
    pop = loans.where(F.col("grade").isin(*grades) & F.col("vintage_year").isNotNull())
    g = seg.summarize(pop, ["vintage_year", "grade"], sums=["funded_amnt"])
    return g.select(
        "vintage_year",
        "grade",
        F.col("n").alias("total_loans"),
        F.col("k").alias("charged_off_count"),
        seg.rate().alias("charge_off_rate_pct"),
        seg.total_of("funded_amnt").alias("total_funded_amnt"),
        seg.rate_rank("vintage_year").alias("rank_in_year"),
    ).orderBy("vintage_year", "grade")


def state_grade_rollup(loans: DataFrame, grades=rules.GRADES) -> DataFrame:
    """Loans, funding and charge-off rate per state and grade, with state subtotals and a total."""
    pop = loans.where(F.col("addr_state").isNotNull() & F.col("grade").isin(*grades))
    g = pop.rollup("addr_state", "grade").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(rules.charge_off_flag()).cast("long").alias("k"),
        F.sum("funded_amnt").alias("sum_funded_amnt"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "cell").when(F.col("gid") == 1, "state").otherwise("total")
    return g.select(
        level.alias("level"),
        "addr_state",
        "grade",
        F.col("n").alias("total_loans"),
        seg.total_of("funded_amnt").alias("total_funded_amnt"),
        F.col("k").alias("charged_off_count"),
        seg.rate().alias("charge_off_rate_pct"),
    ).orderBy(F.asc_nulls_last("addr_state"), F.asc_nulls_last("grade"))


def _tier_mix(loans: DataFrame, key: str) -> DataFrame:
    pop = loans.withColumn("risk_tier", rules.risk_tier()).where(
        F.col("risk_tier").isNotNull() & F.col(key).isNotNull()
    )
    g = seg.summarize(pop, [key, "risk_tier"], means=["int_rate_clean"])
    g = g.withColumn("key_n", F.sum("n").over(Window.partitionBy(key)))
    return g.select(
        key,
        "risk_tier",
        F.col("n").alias("borrower_count"),
        exact.pct("n", "key_n").alias("tier_share_pct"),
        seg.rate().alias("tier_charge_off_rate_pct"),
        seg.mean_of("int_rate_clean").alias("avg_int_rate"),
    ).orderBy(key, "risk_tier")


def state_risk_tier_drift(loans: DataFrame) -> DataFrame:
    """High Risk share of each state's loans per issue year and its change from the state's
    previous issue year (percentage points, exact), to spot regional underwriting drift.

    The window runs over the (state, year) aggregates only.
    """
    pop = loans.withColumn("risk_tier", rules.risk_tier()).where(
        F.col("risk_tier").isNotNull() & F.col("addr_state").isNotNull() & F.col("vintage_year").isNotNull()
    )
    g = pop.groupBy("addr_state", "vintage_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("risk_tier") == "High Risk", 1).otherwise(0)).alias("h"),
    )
    w = Window.partitionBy("addr_state").orderBy("vintage_year")
    g = g.select(
        "*",
        F.lag("n").over(w).alias("pn"),
        F.lag("h").over(w).alias("ph"),
        F.lag("vintage_year").over(w).alias("previous_vintage_year"),
    )
    change = exact.rounded(
        exact.as_int("h") * exact.as_int("pn") - exact.as_int("ph") * exact.as_int("n"),
        exact.as_int("n") * exact.as_int("pn"),
        factor=100,
    )
    return g.select(
        "addr_state",
        "vintage_year",
        F.col("n").alias("tiered_loans"),
        F.col("h").alias("high_risk_loans"),
        exact.pct("h", "n").alias("high_risk_share_pct"),
        "previous_vintage_year",
        change.alias("high_risk_share_change_pp"),
    ).orderBy("addr_state", "vintage_year")


def risk_tier_by_state(loans: DataFrame) -> DataFrame:
    """Risk-tier mix and charge-off rate per state."""
    return _tier_mix(loans, "addr_state")


def risk_tier_by_vintage(loans: DataFrame) -> DataFrame:
    """Risk-tier mix and charge-off rate per issue year, to see underwriting drift."""
    return _tier_mix(loans, "vintage_year")


def _npa_by(loans: DataFrame, key: str) -> DataFrame:
    out = reports.npa_summary(loans.where(F.col(key).isNotNull()), keys=[key]).drop("avg_int_rate")
    return out.orderBy(key, rules.npa_severity())


def npa_by_state(loans: DataFrame) -> DataFrame:
    """Non-performing buckets with outstanding principal and recoveries per state."""
    return _npa_by(loans, "addr_state")


def npa_by_vintage(loans: DataFrame) -> DataFrame:
    """Non-performing buckets with outstanding principal and recoveries per issue year."""
    return _npa_by(loans, "vintage_year")


# ---------------------------------------------------------------- geography


def vintage_top_states(loans: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest states by funding within each issue year (ties kept), with shares."""
    pop = loans.where(F.col("vintage_year").isNotNull() & F.col("addr_state").isNotNull())
    g = seg.summarize(pop, ["vintage_year", "addr_state"], sums=["funded_amnt"])
    g = g.withColumn("year_funded", F.sum("sum_funded_amnt").over(Window.partitionBy("vintage_year")))
    g = g.withColumn("state_rank", seg.amount_rank("sum_funded_amnt", "vintage_year"))
    g = g.where(F.col("state_rank") <= k)
    return g.select(
        "vintage_year",
        "addr_state",
        F.col("n").alias("total_loans"),
        seg.total_of("funded_amnt").alias("total_funded_amnt"),
        exact.pct("sum_funded_amnt", "year_funded", 2, 2).alias("share_of_year_pct"),
        seg.rate().alias("charge_off_rate_pct"),
        "state_rank",
    ).orderBy("vintage_year", "state_rank", "addr_state")


def state_share_pareto(loans: DataFrame) -> DataFrame:
    """All states by funded exposure with share, rank and cumulative share."""
    pop = loans.where(F.col("addr_state").isNotNull())
    g = pop.groupBy("addr_state").agg(F.sum("funded_amnt").alias("f"))
    whole = Window.partitionBy()
    ordered = Window.orderBy(F.desc_nulls_last("f"), F.asc("addr_state")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    g = g.withColumn("tf", F.sum("f").over(whole)).withColumn("cf", F.sum("f").over(ordered))
    return g.select(
        "addr_state",
        exact.round_amount("f", 2).alias("total_funded_amnt"),
        exact.pct("f", "tf", 2, 2).alias("share_pct"),
        F.rank().over(Window.orderBy(F.desc_nulls_last("f"))).alias("funded_rank"),
        exact.pct("cf", "tf", 2, 2).alias("cumulative_share_pct"),
        F.col("f").alias("_f"),
    ).orderBy(F.desc_nulls_last("_f"), "addr_state").drop("_f")


def _hhi(state_funded: DataFrame, keys: list) -> DataFrame:
    cents = exact.as_int(F.col("f"), 2)
    g = state_funded.groupBy(*keys).agg(
        F.sum(cents * cents).alias("sq"),
        F.sum(cents).alias("tot"),
        F.count(F.lit(1)).alias("states"),
        F.min(F.struct((F.lit(0) - F.col("f")).alias("neg"), F.col("addr_state").alias("s"))).alias("top"),
    )
    return g.select(
        *keys,
        exact.rounded_fraction(F.col("sq"), F.col("tot") * F.col("tot"), 4).alias("hhi"),
        F.col("states").cast("long").alias("states"),
        F.col("top.s").alias("largest_state"),
    )


def state_concentration_hhi(loans: DataFrame) -> DataFrame:
    """Herfindahl index of state funding shares (0 to 10,000), overall and per issue year."""
    pop = loans.where(F.col("addr_state").isNotNull() & F.col("funded_amnt").isNotNull())
    per_year = pop.groupBy("vintage_year", "addr_state").agg(F.sum("funded_amnt").alias("f"))
    overall = per_year.groupBy("addr_state").agg(F.sum("f").alias("f"))
    years = _hhi(per_year, ["vintage_year"]).select(F.lit("YEAR").alias("scope"), "*")
    total = _hhi(overall, []).select(
        F.lit("ALL").alias("scope"), F.lit(None).cast("int").alias("vintage_year"), "*"
    )
    return total.unionByName(years).orderBy("scope", F.asc_nulls_first("vintage_year"))


# ---------------------------------------------------------------- trends


def state_monthly_trend(loans: DataFrame) -> DataFrame:
    """The monthly charge-off trend computed separately for every state."""
    return reports.monthly_trend(loans.where(F.col("addr_state").isNotNull()), partition="addr_state")


def grade_monthly_trend(loans: DataFrame, grades=rules.GRADES) -> DataFrame:
    """The monthly charge-off trend computed separately for every grade."""
    return reports.monthly_trend(loans.where(F.col("grade").isin(*grades)), partition="grade")


def issuance_monthly_volume(loans: DataFrame, window: int = 3) -> DataFrame:
    """Monthly origination volume: trailing mean, month-over-month change, running total."""
    pop = loans.where(F.col("issue_month").isNotNull())
    g = pop.groupBy("issue_month").agg(F.count(F.lit(1)).alias("n"), F.sum("funded_amnt").alias("f"))
    g = seg.with_trend(g, "issue_month", "f", rows=window)
    g = seg.with_cumulative(g, "issue_month", cols=["f"])
    return g.select(
        parsing.month_key("issue_month").alias("loan_month"),
        F.col("n").alias("loans_issued"),
        exact.round_amount("f", 2).alias("funded_amnt"),
        exact.rounded(F.col("roll_sum"), F.col("roll_cnt"), num_scale=2).alias("rolling_3mo_avg_funded"),
        seg.change_pct("f", scale=2).alias("mom_change_pct"),
        exact.round_amount("cum_f", 2).alias("cumulative_funded"),
    ).orderBy("loan_month")


# ---------------------------------------------------------------- per loan and per title


def loan_flags(loans: DataFrame) -> DataFrame:
    """Charge-off flag, risk tier and NPA bucket on every clean loan row."""
    return loans.select(
        "id",
        rules.charge_off_flag().alias("charge_off_flag"),
        rules.risk_tier().alias("risk_tier"),
        rules.npa_bucket().alias("npa_bucket"),
    )


def emp_title_risk(parsed: DataFrame, min_count: int = 50) -> DataFrame:
    """Charge-off rate and pricing per normalised job title held by at least ``min_count`` loans."""
    pop = parsed.withColumn("title_key", parsing.title_key("emp_title")).where(F.col("title_key").isNotNull())
    g = seg.summarize(pop, "title_key", means=["int_rate_clean", "loan_amnt"]).where(F.col("n") >= min_count)
    return g.select(
        "title_key",
        F.col("n").alias("loans"),
        F.col("k").alias("charged_off_count"),
        seg.rate().alias("charge_off_rate_pct"),
        seg.mean_of("int_rate_clean").alias("avg_int_rate"),
        seg.mean_of("loan_amnt").alias("avg_loan_amnt"),
    ).orderBy(F.desc("loans"), "title_key")



# ---------------------------------------------------------------- reference SQL (DuckDB)


def _benchmark_sql(key: str, where: str = "") -> str:
    return sq.with_parsed(f"""
, g AS (
  SELECT {key}, count(*) AS n, sum({sq.CO}) AS k, sum(int_rate_clean) AS s, count(int_rate_clean) AS c
  FROM parsed {where} GROUP BY {key}
), p AS (SELECT *, sum(k) OVER () AS pk, sum(n) OVER () AS pn FROM g)
SELECT {key}, n AS total_loans, k AS charged_off_count, {sq.pct('k', 'n')} AS charge_off_rate_pct,
       {sq.rounded('s', 'c', 4)} AS avg_int_rate, {sq.pct('pk', 'pn')} AS portfolio_rate_pct,
       CASE WHEN {sq.gt('k', 'n', 'pk', 'pn')} THEN 'Above Benchmark' ELSE 'Below Benchmark' END AS benchmark_flag
FROM p""")


SUBGRADE_BENCHMARK_SQL = _benchmark_sql("sub_grade", "WHERE sub_grade IS NOT NULL")
PURPOSE_BENCHMARK_SQL = _benchmark_sql("purpose")
TERM_BENCHMARK_SQL = _benchmark_sql("term")
HOME_OWNERSHIP_BENCHMARK_SQL = _benchmark_sql("home_ownership")
EMP_LENGTH_BENCHMARK_SQL = _benchmark_sql("emp_length")

PRICING_GAP_BY_GRADE_SQL = sq.with_clean(f"""
, g AS (
  SELECT grade, count(*) AS n, sum({sq.CO}) AS k, sum(int_rate_clean) AS s, count(int_rate_clean) AS c
  FROM clean WHERE grade IN {sq.GRADES} GROUP BY grade
), x AS (
  SELECT *, CAST(s * 10000 AS HUGEINT) * n - CAST(1000000 AS HUGEINT) * k * c AS gn,
         CASE WHEN c > 0 THEN CAST(10000 AS HUGEINT) * c * n END AS gd
  FROM g
)
SELECT grade, n AS total_loans, {sq.rounded('s', 'c', 4)} AS avg_int_rate, {sq.pct('k', 'n')} AS charge_off_rate_pct,
       {sq.rounded('gn', 'gd')} AS pricing_gap_pp, CASE WHEN c > 0 THEN gn < 0 END AS underpriced
FROM x""")

GRADE_RATE_INTERVALS_SQL = sq.with_clean(f"""
, g AS (SELECT grade, count(*) AS n, sum({sq.CO}) AS k FROM clean WHERE grade IN {sq.GRADES} GROUP BY grade)
, p AS (SELECT *, 100.0 * sum(k) OVER () / sum(n) OVER () AS pooled, k::DOUBLE / n AS r, 1.959964 AS z FROM g)
, w AS (
  SELECT *, (r + z*z / (2*n)) / (1 + z*z / n) AS centre,
         z * sqrt(r * (1 - r) / n + z*z / (4.0*n*n)) / (1 + z*z / n) AS half
  FROM p
), b AS (
  SELECT grade, n, k, 100 * r AS rate_pct,
         least(greatest(0.0, 100 * (centre - half)), 100 * r) AS lower_pct,
         greatest(least(100.0, 100 * (centre + half)), 100 * r) AS upper_pct, pooled
  FROM w
)
SELECT grade, n, k, rate_pct, lower_pct, upper_pct,
       (pooled < lower_pct OR pooled > upper_pct) AS separated_from_pooled
FROM b""")

EXPOSURE_BY_STATUS_SQL = sq.with_clean(f"""
, g AS (SELECT loan_status, count(*) AS n, sum(funded_amnt) AS f, sum(total_pymnt) AS p FROM clean GROUP BY loan_status)
, t AS (SELECT *, sum(f) OVER () AS tf FROM g)
SELECT loan_status, n AS total_loans, {sq.rounded('f', '1', 2)} AS total_funded_amnt,
       {sq.rounded('p', '1', 8)} AS total_paid, {sq.pct('f', 'tf', 2, 2)} AS funded_share_pct,
       coalesce(loan_status IN ('Charged Off', 'Default'), false) AS is_charge_off
FROM t""")

PAYMENT_PROGRESS_BY_VINTAGE_SQL = sq.with_clean(f"""
, g AS (
  SELECT vintage_year, sum(funded_amnt) AS f, sum(total_pymnt) AS p, sum(recoveries) AS r,
         sum(CASE WHEN funded_amnt IS NOT NULL AND total_pymnt IS NOT NULL THEN total_pymnt END) AS pb,
         sum(CASE WHEN funded_amnt IS NOT NULL AND total_pymnt IS NOT NULL THEN funded_amnt END) AS fb
  FROM clean WHERE vintage_year IS NOT NULL GROUP BY vintage_year
)
SELECT vintage_year, {sq.rounded('f', '1', 2)} AS total_funded_amnt, {sq.rounded('p', '1', 8)} AS total_paid,
       {sq.rounded('r', '1', 8)} AS total_recoveries, {sq.pct('pb', 'fb', 8, 2)} AS paid_ratio_pct
FROM g""")


def _band_curve_sql(col: str, width: int, typ: str) -> str:
    return sq.with_clean(f"""
, b AS (SELECT *, CAST(floor({col} / {width}) * {width} AS {typ}) AS band_low FROM clean WHERE {col} IS NOT NULL)
, g AS (SELECT band_low, count(*) AS n, sum({sq.CO}) AS k, sum(int_rate_clean) AS s, count(int_rate_clean) AS c
        FROM b GROUP BY band_low)
, w AS (SELECT *, sum(k) OVER (ORDER BY band_low) AS ck, sum(n) OVER (ORDER BY band_low) AS cn FROM g)
SELECT band_low, n AS total_loans, k AS charged_off_count, {sq.pct('k', 'n')} AS charge_off_rate_pct,
       {sq.rounded('s', 'c', 4)} AS avg_int_rate, {sq.pct('ck', 'cn')} AS cumulative_rate_pct
FROM w""")


FICO_BAND_CURVE_SQL = _band_curve_sql("fico_range_low", 20, "INTEGER")
DTI_BAND_CURVE_SQL = _band_curve_sql("dti_clean", 5, "DECIMAL(10,4)")
INT_RATE_BAND_CURVE_SQL = _band_curve_sql("int_rate_clean", 2, "DECIMAL(8,4)")

INCOME_BAND_CURVE_SQL = sq.with_parsed(f"""
, b AS (SELECT *, CAST(least(floor(annual_inc / 25000) * 25000, 250000) AS DECIMAL(18,2)) AS income_band_low
        FROM parsed WHERE annual_inc IS NOT NULL)
, g AS (SELECT income_band_low, count(*) AS n, sum({sq.CO}) AS k, sum(loan_amnt) AS s, count(loan_amnt) AS c
        FROM b GROUP BY income_band_low)
SELECT income_band_low, n AS loans, k AS charged_off_count, {sq.pct('k', 'n')} AS charge_off_rate_pct,
       {sq.rounded('s', 'c', 2)} AS avg_loan_amnt
FROM g""")

FICO_DTI_GRID_SQL = sq.with_clean(f"""
, b AS (SELECT *, CAST(floor(fico_range_low / 20) * 20 AS INTEGER) AS fico_band,
               CAST(floor(dti_clean / 5) * 5 AS DECIMAL(10,4)) AS dti_band
        FROM clean WHERE fico_range_low IS NOT NULL AND dti_clean IS NOT NULL)
, g AS (SELECT fico_band, dti_band, count(*) AS n, sum({sq.CO}) AS k, sum(int_rate_clean) AS s,
               count(int_rate_clean) AS c FROM b GROUP BY fico_band, dti_band)
SELECT fico_band, dti_band, n AS total_loans, k AS charged_off_count, {sq.pct('k', 'n')} AS charge_off_rate_pct,
       {sq.rounded('s', 'c', 4)} AS avg_int_rate, {sq.tier('fico_band', 'dti_band')} AS risk_tier
FROM g""")

GRADE_VINTAGE_MATRIX_SQL = sq.with_clean(f"""
, g AS (SELECT vintage_year, grade, count(*) AS n, sum({sq.CO}) AS k, sum(funded_amnt) AS f FROM clean
        WHERE grade IN {sq.GRADES} AND vintage_year IS NOT NULL GROUP BY vintage_year, grade)
SELECT vintage_year, grade, n AS total_loans, k AS charged_off_count, {sq.pct('k', 'n')} AS charge_off_rate_pct,
       {sq.rounded('f', '1', 2)} AS total_funded_amnt,
       CAST(rank() OVER (PARTITION BY vintage_year ORDER BY {sq.rate_order('k', 'n')}) AS INTEGER) AS rank_in_year
FROM g""")

STATE_GRADE_ROLLUP_SQL = sq.with_clean(f"""
, g AS (SELECT addr_state, grade, count(*) AS n, sum({sq.CO}) AS k, sum(funded_amnt) AS f,
               grouping(addr_state, grade) AS gid
        FROM clean WHERE addr_state IS NOT NULL AND grade IN {sq.GRADES} GROUP BY ROLLUP (addr_state, grade))
SELECT CASE gid WHEN 0 THEN 'cell' WHEN 1 THEN 'state' ELSE 'total' END AS level, addr_state, grade,
       n AS total_loans, {sq.rounded('f', '1', 2)} AS total_funded_amnt, k AS charged_off_count,
       {sq.pct('k', 'n')} AS charge_off_rate_pct
FROM g""")


VINTAGE_LOSS_SEVERITY_SQL = sq.with_clean(f"""
, co AS (SELECT *, greatest(funded_amnt - total_pymnt, 0) AS loss FROM clean
         WHERE loan_status IN ('Charged Off', 'Default') AND vintage_year IS NOT NULL)
, g AS (
  SELECT vintage_year, count(*) AS n, sum(funded_amnt) AS f, sum(recoveries) AS r,
         sum(CASE WHEN funded_amnt IS NOT NULL AND total_pymnt IS NOT NULL THEN loss END) AS l,
         sum(CASE WHEN funded_amnt IS NOT NULL AND total_pymnt IS NOT NULL THEN funded_amnt END) AS fl,
         sum(CASE WHEN funded_amnt IS NOT NULL AND recoveries IS NOT NULL THEN recoveries END) AS rr,
         sum(CASE WHEN funded_amnt IS NOT NULL AND recoveries IS NOT NULL THEN funded_amnt END) AS fr
  FROM co GROUP BY vintage_year
)
SELECT vintage_year, n AS charged_off_loans, {sq.rounded('f', '1', 2)} AS total_funded_amnt,
       {sq.rounded('r', '1', 8)} AS total_recoveries, {sq.rounded('l', '1', 8)} AS unrecovered_principal,
       {sq.pct('l', 'fl', 8, 2)} AS loss_severity_pct, {sq.pct('rr', 'fr', 8, 2)} AS recovery_rate_pct
FROM g""")

STATE_RISK_TIER_DRIFT_SQL = sq.with_clean(f"""
, t AS (SELECT *, {sq.tier()} AS risk_tier FROM clean)
, g AS (SELECT addr_state, vintage_year, count(*) AS n,
               sum(CASE WHEN risk_tier = 'High Risk' THEN 1 ELSE 0 END) AS h
        FROM t WHERE risk_tier IS NOT NULL AND addr_state IS NOT NULL AND vintage_year IS NOT NULL
        GROUP BY addr_state, vintage_year)
, w AS (SELECT *, lag(n) OVER (PARTITION BY addr_state ORDER BY vintage_year) AS pn,
               lag(h) OVER (PARTITION BY addr_state ORDER BY vintage_year) AS ph,
               lag(vintage_year) OVER (PARTITION BY addr_state ORDER BY vintage_year) AS py
        FROM g)
SELECT addr_state, vintage_year, n AS tiered_loans, h AS high_risk_loans, {sq.pct('h', 'n')} AS high_risk_share_pct,
       py AS previous_vintage_year, {sq.rounded('h * pn - ph * n', 'n * pn', 0, 0, 100)} AS high_risk_share_change_pp
FROM w""")


def _tier_mix_sql(key: str) -> str:
    return sq.with_clean(f"""
, t AS (SELECT *, {sq.tier()} AS risk_tier FROM clean)
, g AS (SELECT {key}, risk_tier, count(*) AS n, sum({sq.CO}) AS k, sum(int_rate_clean) AS s, count(int_rate_clean) AS c
        FROM t WHERE risk_tier IS NOT NULL AND {key} IS NOT NULL GROUP BY {key}, risk_tier)
, w AS (SELECT *, sum(n) OVER (PARTITION BY {key}) AS kn FROM g)
SELECT {key}, risk_tier, n AS borrower_count, {sq.pct('n', 'kn')} AS tier_share_pct,
       {sq.pct('k', 'n')} AS tier_charge_off_rate_pct, {sq.rounded('s', 'c', 4)} AS avg_int_rate
FROM w""")


RISK_TIER_BY_STATE_SQL = _tier_mix_sql("addr_state")
RISK_TIER_BY_VINTAGE_SQL = _tier_mix_sql("vintage_year")


def _npa_by_sql(key: str) -> str:
    return sq.with_clean(f"""
, b AS (SELECT *, {sq.NPA} AS npa_bucket FROM clean WHERE {key} IS NOT NULL)
, g AS (SELECT {key}, npa_bucket, count(*) AS loan_count, sum(loan_amnt - total_pymnt) AS o,
               sum(recoveries) AS rec, sum(loan_amnt) AS amt
        FROM b WHERE npa_bucket IS NOT NULL GROUP BY {key}, npa_bucket)
SELECT {key}, npa_bucket, loan_count, {sq.rounded('o', '1', 8)} AS total_outstanding_principal,
       {sq.rounded('rec', '1', 8)} AS total_recoveries, {sq.pct('rec', 'amt', 8, 2)} AS recovery_rate_pct
FROM g""")


NPA_BY_STATE_SQL = _npa_by_sql("addr_state")
NPA_BY_VINTAGE_SQL = _npa_by_sql("vintage_year")

VINTAGE_TOP_STATES_SQL = sq.with_clean(f"""
, g AS (SELECT vintage_year, addr_state, count(*) AS n, sum({sq.CO}) AS k, sum(funded_amnt) AS f FROM clean
        WHERE vintage_year IS NOT NULL AND addr_state IS NOT NULL GROUP BY vintage_year, addr_state)
, w AS (SELECT *, sum(f) OVER (PARTITION BY vintage_year) AS yf,
               rank() OVER (PARTITION BY vintage_year ORDER BY f DESC NULLS LAST) AS r FROM g)
SELECT vintage_year, addr_state, n AS total_loans, {sq.rounded('f', '1', 2)} AS total_funded_amnt,
       {sq.pct('f', 'yf', 2, 2)} AS share_of_year_pct, {sq.pct('k', 'n')} AS charge_off_rate_pct,
       CAST(r AS INTEGER) AS state_rank
FROM w WHERE r <= 5""")

STATE_SHARE_PARETO_SQL = sq.with_clean(f"""
, g AS (SELECT addr_state, sum(funded_amnt) AS f FROM clean WHERE addr_state IS NOT NULL GROUP BY addr_state)
, w AS (SELECT *, sum(f) OVER () AS tf, rank() OVER (ORDER BY f DESC NULLS LAST) AS r,
               sum(f) OVER (ORDER BY f DESC NULLS LAST, addr_state ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cf
        FROM g)
SELECT addr_state, {sq.rounded('f', '1', 2)} AS total_funded_amnt, {sq.pct('f', 'tf', 2, 2)} AS share_pct,
       CAST(r AS INTEGER) AS funded_rank, {sq.pct('cf', 'tf', 2, 2)} AS cumulative_share_pct
FROM w""")


def _hhi_sql(keys: str, source: str) -> str:
    group = f"GROUP BY {keys}" if keys else ""
    sel = f"{keys}," if keys else ""
    return f"""
  SELECT {sel} sum(CAST(f * 100 AS HUGEINT) * CAST(f * 100 AS HUGEINT)) AS sq,
         sum(CAST(f * 100 AS HUGEINT)) AS tot, count(*) AS states,
         arg_min(addr_state, (-f, addr_state)) AS largest_state
  FROM {source} {group}"""


STATE_CONCENTRATION_HHI_SQL = sq.with_clean(f"""
, ys AS (SELECT vintage_year, addr_state, sum(funded_amnt) AS f FROM clean
         WHERE addr_state IS NOT NULL AND funded_amnt IS NOT NULL GROUP BY vintage_year, addr_state)
, al AS (SELECT addr_state, sum(f) AS f FROM ys GROUP BY addr_state)
, h AS (
  SELECT 'YEAR' AS scope, * FROM ({_hhi_sql('vintage_year', 'ys')})
  UNION ALL
  SELECT 'ALL' AS scope, CAST(NULL AS INTEGER) AS vintage_year, * FROM ({_hhi_sql('', 'al')})
), q AS (
  SELECT *, CASE WHEN tot > 0 THEN (2 * sq * 1000000 + tot * tot) // (2 * tot * tot) END AS hq FROM h
)
SELECT scope, vintage_year, (CAST(hq AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)))::DECIMAL(38,2) AS hhi,
       states, largest_state
FROM q""")


def _trend_sql(key: str, where: str) -> str:
    return sq.with_clean(f"""
, g AS (SELECT {key}, issue_month, count(*) AS n, sum({sq.CO}) AS k FROM clean
        WHERE issue_month IS NOT NULL AND {where} GROUP BY {key}, issue_month)
, w AS (
  SELECT *, sum(k) OVER (PARTITION BY {key} ORDER BY issue_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rs,
         count(k) OVER (PARTITION BY {key} ORDER BY issue_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rc,
         lag(k) OVER (PARTITION BY {key} ORDER BY issue_month) AS prev
  FROM g
)
SELECT {key}, strftime(issue_month, '%Y-%m') AS loan_month, n AS total_loans_issued, k AS charged_off_count,
       {sq.pct('k', 'n')} AS charge_off_rate_pct, {sq.rounded('rs', 'rc')} AS rolling_3mo_avg_chargeoffs,
       prev AS prev_month_chargeoffs, {sq.pct('k - prev', 'prev')} AS mom_change_pct
FROM w""")


STATE_MONTHLY_TREND_SQL = _trend_sql("addr_state", "addr_state IS NOT NULL")
GRADE_MONTHLY_TREND_SQL = _trend_sql("grade", f"grade IN {sq.GRADES}")

ISSUANCE_MONTHLY_VOLUME_SQL = sq.with_clean(f"""
, g AS (SELECT issue_month, count(*) AS n, sum(funded_amnt) AS f FROM clean WHERE issue_month IS NOT NULL
        GROUP BY issue_month)
, w AS (
  SELECT *, sum(f) OVER (ORDER BY issue_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rs,
         count(f) OVER (ORDER BY issue_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rc,
         lag(f) OVER (ORDER BY issue_month) AS prev,
         sum(f) OVER (ORDER BY issue_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cf
  FROM g
)
SELECT strftime(issue_month, '%Y-%m') AS loan_month, n AS loans_issued, {sq.rounded('f', '1', 2)} AS funded_amnt,
       {sq.rounded('rs', 'rc', 2)} AS rolling_3mo_avg_funded, {sq.pct('f - prev', 'prev', 2, 2)} AS mom_change_pct,
       {sq.rounded('cf', '1', 2)} AS cumulative_funded
FROM w""")

LOAN_FLAGS_SQL = sq.with_clean(f"""
SELECT id, CAST({sq.CO} AS INTEGER) AS charge_off_flag, {sq.tier()} AS risk_tier, {sq.NPA} AS npa_bucket FROM clean""")

EMP_TITLE_RISK_SQL = sq.with_parsed(f"""
, t AS (SELECT *, nullif(lower(trim(regexp_replace(emp_title, '\\s+', ' ', 'g'), ' ')), '') AS title_key FROM parsed)
, g AS (SELECT title_key, count(*) AS n, sum({sq.CO}) AS k, sum(int_rate_clean) AS s, count(int_rate_clean) AS c,
               sum(loan_amnt) AS sa, count(loan_amnt) AS ca
        FROM t WHERE title_key IS NOT NULL GROUP BY title_key HAVING count(*) >= 50)
SELECT title_key, n AS loans, k AS charged_off_count, {sq.pct('k', 'n')} AS charge_off_rate_pct,
       {sq.rounded('s', 'c', 4)} AS avg_int_rate, {sq.rounded('sa', 'ca', 2)} AS avg_loan_amnt
FROM g""")
