"""The six portfolio risk reports.

Each takes the clean loan view (see :func:`creditlens.plans.clean.clean_loans`) and
returns a small ordered DataFrame.  Thresholds are keyword arguments whose defaults are
the standard report settings.  All rates, means and amounts are exact values rounded
half away from zero to two decimals once, on output; flags and ranks compare the exact,
unrounded ratios.

Each report aggregates first and runs its windows over the aggregated rows, so the only
shuffle of loan data is one exchange of per-task subtotals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import exact, parsing, rules
from creditlens.operators import segments as seg
from creditlens.plans import sqltext as sq


def grade_totals(loans: DataFrame, grades=rules.GRADES) -> DataFrame:
    """Additive per-grade totals behind the grade benchmark (rows, charge-offs, sums, counts)."""
    pop = loans.where(F.col("grade").isin(*grades))
    return seg.summarize(pop, "grade", means=["int_rate_clean", "loan_amnt"])


def grade_benchmark_from_totals(totals: DataFrame) -> DataFrame:
    """The grade benchmark report from per-grade totals (see :func:`grade_totals`)."""
    g = seg.with_pooled(totals)
    return g.select(
        "grade",
        F.col("n").alias("total_loans"),
        F.col("k").alias("charged_off_count"),
        seg.rate().alias("charge_off_rate_pct"),
        seg.mean_of("int_rate_clean").alias("avg_int_rate"),
        seg.mean_of("loan_amnt").alias("avg_loan_amnt"),
        seg.rate("pool_k", "pool_n").alias("portfolio_avg_charge_off_rate"),
        rules.benchmark_flag(seg.above_pooled()).alias("benchmark_flag"),
    ).orderBy(F.desc("charge_off_rate_pct"), F.asc("grade"))


def grade_benchmark(loans: DataFrame, grades=rules.GRADES) -> DataFrame:
    """Charge-off rate, mean rate and mean amount per grade against the pooled rate.

    The benchmark is 100 * (all charge-offs) / (all loans) over the listed grades, not the
    mean of the grade rates; a grade exactly at the benchmark is 'Below Benchmark'.
    """
    return grade_benchmark_from_totals(grade_totals(loans, grades))


def vintage_cohorts(loans: DataFrame) -> DataFrame:
    """Loans, funding and charge-off rate per issue year, with the worst-vintage rank.

    Rank 1 is the highest exact rate; ties share a rank and leave a gap.  Rows are in
    year order, not rank order.
    """
    pop = loans.where(F.col("vintage_year").isNotNull())
    g = seg.summarize(pop, "vintage_year", sums=["funded_amnt"])
    return g.select(
        "vintage_year",
        F.col("n").alias("total_loans"),
        seg.total_of("funded_amnt").alias("total_funded_amnt"),
        F.col("k").alias("charged_off_count"),
        seg.rate().alias("charge_off_rate_pct"),
        seg.rate_rank().alias("worst_vintage_rank"),
    ).orderBy("vintage_year")


def risk_tier_pricing(loans: DataFrame, min_count: int = 500) -> DataFrame:
    """Borrower risk tiers by credit score and DTI, with pricing and charge-off rates.

    Loans missing either input have no tier and are not reported, but they do count in
    the portfolio rate, which covers the whole clean view.  Tiers with fewer than
    ``min_count`` loans are suppressed, so the result may be empty.
    """
    tiered = loans.withColumn("risk_tier", rules.risk_tier())
    g = seg.with_pooled(
        seg.summarize(tiered, "risk_tier", means=["dti_clean", "fico_range_low", "int_rate_clean"])
    )
    g = g.where(F.col("risk_tier").isNotNull() & (F.col("n") >= min_count))
    return g.select(
        "risk_tier",
        F.col("n").alias("borrower_count"),
        seg.mean_of("dti_clean").alias("avg_dti"),
        seg.mean_of("fico_range_low").alias("avg_fico_score"),
        seg.mean_of("int_rate_clean").alias("avg_int_rate"),
        seg.rate().alias("tier_charge_off_rate_pct"),
        seg.rate("pool_k", "pool_n").alias("portfolio_charge_off_rate_pct"),
    ).orderBy(F.desc("tier_charge_off_rate_pct"), F.asc("risk_tier"))


def concentration_flag(margin_pp) -> F.Column:
    """'High Risk' over ``margin_pp`` points above the national rate, 'At Risk' above it."""
    k, n, pk, pn = (exact.as_int(F.col(c)) for c in ("k", "n", "pool_k", "pool_n"))
    gap = (k * pn - pk * n) * exact._big(100 * 10**6)
    margin = exact._big(round(margin_pp * 10**6)) * n * pn
    return (
        F.when(gap > margin, "High Risk")
        .when(gap > 0, "At Risk")
        .otherwise("Healthy")
    )


def state_concentration(loans: DataFrame, top_n: int = 10, margin_pp=5) -> DataFrame:
    """Largest states by funded exposure, with share and a charge-off risk flag.

    Shares and the national rate cover every state and come before the top-``top_n``
    cut, which keeps ties (so more than ``top_n`` rows may return).
    """
    pop = loans.where(F.col("addr_state").isNotNull())
    g = seg.with_pooled(seg.summarize(pop, "addr_state", sums=["funded_amnt"]))
    g = g.withColumn("all_funded", F.sum("sum_funded_amnt").over(Window.partitionBy()))
    g = g.withColumn("funded_rank", seg.amount_rank("sum_funded_amnt"))
    g = g.where(F.col("funded_rank") <= top_n)
    return g.select(
        "addr_state",
        F.col("n").alias("total_loans"),
        seg.total_of("funded_amnt").alias("total_funded_amnt"),
        exact.pct("sum_funded_amnt", "all_funded", 2, 2).alias("portfolio_share_pct"),
        seg.rate().alias("state_charge_off_rate_pct"),
        seg.rate("pool_k", "pool_n").alias("national_charge_off_rate_pct"),
        concentration_flag(margin_pp).alias("risk_flag"),
        F.col("sum_funded_amnt").alias("_order"),
    ).orderBy(F.desc_nulls_last("_order"), F.asc("addr_state")).drop("_order")


def npa_summary(loans: DataFrame, keys=()) -> DataFrame:
    """Non-performing loans per bucket (and optional keys) with recoveries."""
    keys = list(keys)
    pop = loans.withColumn("npa_bucket", rules.npa_bucket()).where(F.col("npa_bucket").isNotNull())
    both = F.col("loan_amnt").isNotNull() & F.col("total_pymnt").isNotNull()
    pop = pop.withColumn("outstanding", F.when(both, F.col("loan_amnt") - F.col("total_pymnt")))
    g = pop.groupBy(*keys, "npa_bucket").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("outstanding").alias("sum_outstanding"),
        F.sum("recoveries").alias("sum_recoveries"),
        F.sum("loan_amnt").alias("sum_loan_amnt"),
        F.sum("int_rate_clean").alias("sum_int_rate_clean"),
        F.count("int_rate_clean").alias("cnt_int_rate_clean"),
    )
    return g.select(
        *keys,
        "npa_bucket",
        "loan_count",
        exact.round_amount("sum_outstanding", 8).alias("total_outstanding_principal"),
        exact.round_amount("sum_recoveries", 8).alias("total_recoveries"),
        exact.pct("sum_recoveries", "sum_loan_amnt", 8, 2).alias("recovery_rate_pct"),
        seg.mean_of("int_rate_clean").alias("avg_int_rate"),
    )


def npa_recovery(loans: DataFrame) -> DataFrame:
    """Non-performing assets by severity bucket: outstanding principal and recoveries.

    Outstanding principal sums ``loan_amnt - total_pymnt`` per row (negative terms kept,
    rows missing either value skipped); the recovery rate divides recoveries by the
    bucket's loan amount.  Rows come most severe first: Loss, Doubtful, Substandard.
    """
    return npa_summary(loans).orderBy(rules.npa_severity())


def trend_columns(count_name: str = "total_loans_issued") -> list:
    return [
        F.col("n").alias(count_name),
        F.col("k").alias("charged_off_count"),
        seg.rate().alias("charge_off_rate_pct"),
        exact.mean2(F.col("roll_sum"), F.col("roll_cnt")).alias("rolling_3mo_avg_chargeoffs"),
        F.col("prev").alias("prev_month_chargeoffs"),
        seg.change_pct("k").alias("mom_change_pct"),
    ]


def monthly_trend(loans: DataFrame, window: int = 3, partition=()) -> DataFrame:
    """Charge-offs per issue month with a trailing mean and month-over-month change.

    Both step over rows, not calendar months: missing months are not filled in and the
    first rows average fewer values.  The change is null on the first row and after a
    month with no charge-offs.  ``partition`` computes one trend per key value.
    """
    keys = [partition] if isinstance(partition, str) else list(partition)
    pop = loans.where(F.col("issue_month").isNotNull())
    g = seg.summarize(pop, [*keys, "issue_month"])
    g = seg.with_trend(g, "issue_month", "k", partition=keys, rows=window)
    out = g.select(*keys, parsing.month_key("issue_month").alias("loan_month"), *trend_columns())
    return out.orderBy(*keys, "loan_month")


# Reference SQL (DuckDB) for each report with default settings, over a table named loan_book.

GRADE_BENCHMARK_SQL = sq.with_clean(f"""
, g AS (
  SELECT grade, count(*) AS n, sum({sq.CO}) AS k,
         sum(int_rate_clean) AS s_rate, count(int_rate_clean) AS c_rate,
         sum(loan_amnt) AS s_amt, count(loan_amnt) AS c_amt
  FROM clean WHERE grade IN ('A','B','C','D','E','F','G') GROUP BY grade
), p AS (SELECT *, sum(k) OVER () AS pk, sum(n) OVER () AS pn FROM g)
SELECT grade, n AS total_loans, k AS charged_off_count, {sq.pct('k', 'n')} AS charge_off_rate_pct,
       {sq.rounded('s_rate', 'c_rate', 4)} AS avg_int_rate, {sq.rounded('s_amt', 'c_amt', 2)} AS avg_loan_amnt,
       {sq.pct('pk', 'pn')} AS portfolio_avg_charge_off_rate,
       CASE WHEN {sq.gt('k', 'n', 'pk', 'pn')} THEN 'Above Benchmark' ELSE 'Below Benchmark' END AS benchmark_flag
FROM p ORDER BY charge_off_rate_pct DESC, grade""")

VINTAGE_COHORTS_SQL = sq.with_clean(f"""
, g AS (
  SELECT vintage_year, count(*) AS n, sum({sq.CO}) AS k, sum(funded_amnt) AS f
  FROM clean WHERE vintage_year IS NOT NULL GROUP BY vintage_year
)
SELECT vintage_year, n AS total_loans, {sq.rounded('f', '1', 2)} AS total_funded_amnt, k AS charged_off_count,
       {sq.pct('k', 'n')} AS charge_off_rate_pct,
       CAST(rank() OVER (ORDER BY {sq.rate_order('k', 'n')}) AS INTEGER) AS worst_vintage_rank
FROM g ORDER BY vintage_year""")

_TIER = """CASE WHEN fico_range_low IS NULL OR dti_clean IS NULL THEN NULL
  WHEN fico_range_low >= 720 AND dti_clean <= 15 THEN 'Low Risk'
  WHEN fico_range_low < 660 OR dti_clean > 30 THEN 'High Risk' ELSE 'Medium Risk' END"""

RISK_TIER_PRICING_SQL = sq.with_clean(f"""
, t AS (SELECT *, {_TIER} AS risk_tier FROM clean)
, g AS (
  SELECT risk_tier, count(*) AS n, sum({sq.CO}) AS k,
         sum(dti_clean) AS s_dti, count(dti_clean) AS c_dti,
         sum(fico_range_low) AS s_fico, count(fico_range_low) AS c_fico,
         sum(int_rate_clean) AS s_rate, count(int_rate_clean) AS c_rate
  FROM t GROUP BY risk_tier
), p AS (SELECT *, sum(k) OVER () AS pk, sum(n) OVER () AS pn FROM g)
SELECT risk_tier, n AS borrower_count, {sq.rounded('s_dti', 'c_dti', 4)} AS avg_dti,
       {sq.rounded('s_fico', 'c_fico')} AS avg_fico_score, {sq.rounded('s_rate', 'c_rate', 4)} AS avg_int_rate,
       {sq.pct('k', 'n')} AS tier_charge_off_rate_pct, {sq.pct('pk', 'pn')} AS portfolio_charge_off_rate_pct
FROM p WHERE risk_tier IS NOT NULL AND n >= 500
ORDER BY tier_charge_off_rate_pct DESC, risk_tier""")

STATE_CONCENTRATION_SQL = sq.with_clean(f"""
, g AS (
  SELECT addr_state, count(*) AS n, sum({sq.CO}) AS k, sum(funded_amnt) AS f
  FROM clean WHERE addr_state IS NOT NULL GROUP BY addr_state
), p AS (
  SELECT *, sum(k) OVER () AS pk, sum(n) OVER () AS pn, sum(f) OVER () AS tf,
         rank() OVER (ORDER BY f DESC NULLS LAST) AS r
  FROM g
), d AS (
  SELECT *, (CAST(k AS HUGEINT) * pn - CAST(pk AS HUGEINT) * n) * 100 AS gap FROM p WHERE r <= 10
)
SELECT addr_state, n AS total_loans, {sq.rounded('f', '1', 2)} AS total_funded_amnt,
       {sq.pct('f', 'tf', 2, 2)} AS portfolio_share_pct, {sq.pct('k', 'n')} AS state_charge_off_rate_pct,
       {sq.pct('pk', 'pn')} AS national_charge_off_rate_pct,
       CASE WHEN gap > 5 * CAST(n AS HUGEINT) * pn THEN 'High Risk' WHEN gap > 0 THEN 'At Risk'
            ELSE 'Healthy' END AS risk_flag
FROM d ORDER BY f DESC NULLS LAST, addr_state""")

NPA_RECOVERY_SQL = sq.with_clean(f"""
, b AS (
  SELECT *, CASE WHEN loan_status IN ('Charged Off', 'Default') THEN 'Loss'
                 WHEN loan_status = 'Late (31-120 days)' THEN 'Doubtful'
                 WHEN loan_status = 'Late (16-30 days)' THEN 'Substandard' END AS npa_bucket
  FROM clean
), g AS (
  SELECT npa_bucket, count(*) AS loan_count, sum(loan_amnt - total_pymnt) AS o,
         sum(recoveries) AS rec, sum(loan_amnt) AS amt,
         sum(int_rate_clean) AS s_rate, count(int_rate_clean) AS c_rate
  FROM b WHERE npa_bucket IS NOT NULL GROUP BY npa_bucket
)
SELECT npa_bucket, loan_count, {sq.rounded('o', '1', 8)} AS total_outstanding_principal,
       {sq.rounded('rec', '1', 8)} AS total_recoveries, {sq.pct('rec', 'amt', 8, 2)} AS recovery_rate_pct,
       {sq.rounded('s_rate', 'c_rate', 4)} AS avg_int_rate
FROM g ORDER BY CASE npa_bucket WHEN 'Loss' THEN 1 WHEN 'Doubtful' THEN 2 ELSE 3 END""")

MONTHLY_TREND_SQL = sq.with_clean(f"""
, g AS (
  SELECT issue_month, count(*) AS n, sum({sq.CO}) AS k FROM clean
  WHERE issue_month IS NOT NULL GROUP BY issue_month
), w AS (
  SELECT *, sum(k) OVER (ORDER BY issue_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rs,
         count(k) OVER (ORDER BY issue_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rc,
         lag(k) OVER (ORDER BY issue_month) AS prev
  FROM g
)
SELECT strftime(issue_month, '%Y-%m') AS loan_month, n AS total_loans_issued, k AS charged_off_count,
       {sq.pct('k', 'n')} AS charge_off_rate_pct, {sq.rounded('rs', 'rc')} AS rolling_3mo_avg_chargeoffs,
       prev AS prev_month_chargeoffs, {sq.pct('k - prev', 'prev')} AS mom_change_pct
FROM w ORDER BY loan_month""")
