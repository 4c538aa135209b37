"""What defaults cost: expected loss, its distribution in bad times, and what finished loans earned."""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions import exact, parsing, rules
from creditlens.plans import clean, sqltext
from creditlens.plans.models import FINISHED_STATUSES

OPEN_STATUSES = ("Current", *rules.DELINQUENT_STATUSES)
LEVELS = (0.5, 0.9, 0.99, 0.999)
BLOCK = 2048  # scenarios drawn at a time


def expected_credit_loss(loans: DataFrame, grades=rules.GRADES) -> DataFrame:
    """Expected loss on open loans per grade: default rate times loss severity times outstanding principal.

    The default rate is the charged-off share of a grade's finished loans and the severity the part of their amount
    that charged-off loans did not recover. A grade that never had a default expects no loss; otherwise a figure
    that is unknown leaves the expected loss unknown.
    """
    status = F.col("loan_status")
    is_open, charged_off = status.isin(*OPEN_STATUSES), rules.is_charge_off()
    g = (
        loans.where(F.col("grade").isin(*grades) & status.isin(*OPEN_STATUSES, *FINISHED_STATUSES))
        .groupBy("grade")
        .agg(
            F.count_if(is_open).alias("open_loans"),
            F.try_divide(F.count_if(charged_off), F.count_if(~is_open)).alias("default_rate"),
            F.sum(F.when(charged_off, F.col("recoveries"))).cast("double").alias("_recovered"),
            F.sum(F.when(charged_off, F.col("loan_amnt"))).cast("double").alias("_lent"),
            F.sum(F.when(is_open, F.col("loan_amnt") - F.col("total_pymnt"))).alias("_exposure"),
        )
    )
    g = g.where("open_loans > 0").select(
        "grade",
        "open_loans",
        "default_rate",
        (1 - F.try_divide("_recovered", "_lent")).alias("loss_severity"),
        exact.round_amount("_exposure", 8).alias("exposure"),
    )
    product = F.col("default_rate") * F.col("loss_severity") * F.col("exposure").cast("double")
    none_expected = (F.col("default_rate") == 0) & F.col("exposure").isNotNull()
    return g.withColumn("expected_loss", F.when(none_expected, 0.0).otherwise(product)).orderBy("grade")


def _conditional_rates(rates: list[float], scenario: np.ndarray, scenarios: int, correlation: float) -> np.ndarray:
    """Default probability of each grade (columns) in each scenario of the economy (rows)."""
    normal = NormalDist()
    economy = np.frompyfunc(normal.inv_cdf, 1, 1)((scenario + 0.5) / scenarios).astype(float)
    columns = []
    for p in rates:
        if 0 < p < 1:
            reach = (normal.inv_cdf(p) + math.sqrt(correlation) * economy) / math.sqrt(1 - correlation)
            columns.append(np.frompyfunc(normal.cdf, 1, 1)(reach).astype(float))
        else:
            columns.append(np.full(len(scenario), float(p)))
    return np.stack(columns, axis=1)


def portfolio_loss_distribution(
    loans: DataFrame, levels=LEVELS, correlation: float = 0.15, scenarios: int = 1 << 19, singles: int = 1000, seed: int = 11
) -> DataFrame:
    """Loss on all open loans that is exceeded only with probability 1 - level, when defaults cluster.

    One normal variable, the state of the economy, moves all default probabilities together (``correlation``); given it,
    loans default independently. Its values are spread evenly over the scenarios. In each scenario the ``singles``
    loans with the largest possible losses default one by one. Of all others the number of defaults is drawn per
    grade, and their loss from the mean and variance that so many of the grade's loans have together. So small
    portfolios are drawn loan by loan, and for large ones the work after two scans doesn't grow with the loans.

    Loans without amount or payments, and grades without default rate or severity, take no part. No loans: no rows.
    """
    spark = loans.sparkSession
    known = expected_credit_loss(loans).where("default_rate is not null and loss_severity is not null").collect()  # a row per grade
    grades = [x.grade for x in known]
    rates = [x.default_rate for x in known]
    empty = spark.createDataFrame([], "level double, loss double, expected_loss double")
    if not known:
        return empty
    severity = F.create_map(*(F.lit(v) for x in known for v in (x.grade, x.loss_severity)))
    owed = (F.col("loan_amnt") - F.col("total_pymnt")).cast("double")
    at_risk = loans.where(F.col("loan_status").isin(*OPEN_STATUSES) & F.col("grade").isin(grades))
    at_risk = at_risk.select("grade", (severity[F.col("grade")] * owed).alias("loss")).where("loss is not null")
    sums = {x.grade: x for x in at_risk.groupBy("grade").agg(F.count("*").alias("n"), F.sum("loss").alias("s"), F.sum(F.col("loss") ** 2).alias("q")).collect()}
    if not sums:
        return empty
    largest = at_risk.orderBy(F.abs("loss").desc(), "grade").limit(singles).collect()
    alone = [np.array([x.loss for x in largest if x.grade == g]) for g in grades]
    others = []  # number, mean and variance of the remaining losses per grade
    for grade, own in zip(grades, alone):
        n = sums[grade].n - len(own) if grade in sums else 0
        mean = (sums[grade].s - own.sum()) / n if n else 0.0
        variance = max((sums[grade].q - (own**2).sum()) / n - mean**2, 0.0) if n > 1 else 0.0
        others.append((n, mean, variance))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in (b for batch in batches for b in batch["id"]):
            random = np.random.default_rng([seed, block])  # a repeated task draws the same
            scenario = np.arange(block * BLOCK, min((block + 1) * BLOCK, scenarios))
            chance = _conditional_rates(rates, scenario, scenarios, correlation)
            total = np.zeros(len(scenario))
            for i, (own, (n, mean, variance)) in enumerate(zip(alone, others)):
                if len(own):
                    defaulted = random.random((len(scenario), len(own)), dtype=np.float32) < chance[:, i : i + 1]
                    total += defaulted.astype(float) @ own
                if n:
                    defaults = random.binomial(n, chance[:, i])
                    spread = np.sqrt(variance * defaults * ((n - defaults) / max(n - 1, 1)))
                    total += defaults * mean + spread * random.standard_normal(len(scenario))
            yield pd.DataFrame({"loss": total})

    blocks = -(-scenarios // BLOCK)
    drawn = spark.range(0, blocks, 1, min(blocks, 64)).mapInPandas(draw, "loss double")
    ordered = drawn.agg(F.sort_array(F.collect_list("loss")).alias("losses"))  # one number per scenario
    at = [F.struct(F.lit(q).alias("level"), F.element_at("losses", F.lit(math.ceil(q * scenarios))).alias("loss")) for q in levels]
    expected = sum(rate * sums[g].s for g, rate in zip(grades, rates) if g in sums)
    return ordered.select(F.inline(F.array(*at))).withColumn("expected_loss", F.lit(float(expected)))


def _monthly_rate(months: np.ndarray, paid: np.ndarray, recovered: np.ndarray, lent: float) -> float | None:
    """Monthly rate at which ``lent`` equals the discounted returns: ``paid[i]`` in equal parts over the first
    ``months[i]`` months and ``recovered[i]`` in the last of them."""
    flows = np.zeros(months.max() + 1)
    np.add.at(flows, months, paid / months)
    flows = flows[::-1].cumsum()[::-1]  # a part is due in every month up to the last
    np.add.at(flows, months, recovered)
    flows[0] = 0.0
    back = flows.sum()
    if not back > 0:
        return None
    month = np.flatnonzero(flows)
    # The discount factor of a month lies between 1 and lent / back, and the discounted sum grows with it.
    low, high = sorted((1.0, lent / back))
    with np.errstate(over="ignore"):
        for _ in range(200):
            middle = (low + high) / 2
            if (flows[month] * middle ** month.astype(float)).sum() < lent:
                low = middle
            else:
                high = middle
    return 2 / (low + high) - 1


def realised_return(book: DataFrame, grades=rules.GRADES) -> DataFrame:
    """What finished loans of each grade earned per year after defaults, in percent (twelve times the monthly rate).

    A loan's payments are spread evenly over the months from issue to its last payment; recoveries arrive in that
    month. Loans of one grade and duration are summed first, so the rate is found from one row per month of duration.
    Loans without a readable issue or last payment month, amount or payments are left out.
    """
    duration = parsing.month_index(parsing.issue_month("last_pymnt_d")) - parsing.month_index("issue_month")
    finished = clean.parsed_loans(book).where(F.col("grade").isin(*grades) & F.col("loan_status").isin(*FINISHED_STATUSES))
    rows = finished.withColumn("months", F.greatest(duration, F.lit(1))).withColumn("recoveries", F.coalesce("recoveries", F.lit(0)))
    rows = rows.where(duration.isNotNull()).where("funded_amnt > 0 and total_pymnt >= 0 and recoveries >= 0")
    alike = rows.groupBy("grade", "months").agg(
        F.count("*").alias("loans"), *(F.sum(c).alias(c) for c in ("funded_amnt", "total_pymnt", "recoveries"))
    )
    grade = alike.groupBy("grade").agg(
        F.sum("loans").alias("loans"),
        exact.round_amount(F.sum("funded_amnt"), 2).alias("paid_out"),
        exact.round_amount(F.sum("total_pymnt") + F.sum("recoveries"), 8).alias("received"),
        F.sum("funded_amnt").cast("double").alias("lent"),
        F.collect_list(F.struct("months", F.col("total_pymnt").cast("double").alias("paid"), F.col("recoveries").cast("double").alias("recovered"))).alias("back"),
    )

    @F.pandas_udf("double")
    def yearly(lent: pd.Series, back: pd.Series) -> pd.Series:
        found = []
        for amount, rows in zip(lent, back):
            sides = (np.array([x[c] for x in rows]) for c in ("months", "paid", "recovered"))
            found.append(_monthly_rate(*sides, amount))
        return 1200 * pd.Series(found, dtype="float64")

    return grade.orderBy("grade").select("grade", "loans", "paid_out", "received", yearly("lent", "back").alias("annual_return_pct"))


# Reference SQL (DuckDB)
EXPECTED_CREDIT_LOSS_SQL = sqltext.with_clean(f"""
, f AS (SELECT grade, count(*) AS n, sum({sqltext.CO}) AS k,
    sum(recoveries) FILTER (loan_status <> 'Fully Paid') AS rec, sum(loan_amnt) FILTER (loan_status <> 'Fully Paid') AS lent
  FROM clean WHERE loan_status IN ('Fully Paid', 'Charged Off', 'Default') GROUP BY grade)
, o AS (SELECT grade, count(*) AS open_loans, sum(loan_amnt - total_pymnt) AS owed
  FROM clean WHERE loan_status IN ('Current', 'In Grace Period', 'Late (16-30 days)', 'Late (31-120 days)') AND grade IN {sqltext.GRADES} GROUP BY grade)
, r AS (SELECT o.grade, open_loans, k::DOUBLE / n AS default_rate, 1 - rec::DOUBLE / nullif(lent, 0)::DOUBLE AS loss_severity,
    {sqltext.rounded('owed', '1', 8)} AS exposure
  FROM o LEFT JOIN f ON f.grade = o.grade)
SELECT *, CASE WHEN default_rate = 0 AND exposure IS NOT NULL THEN 0 ELSE default_rate * loss_severity * exposure::DOUBLE END AS expected_loss FROM r""")
