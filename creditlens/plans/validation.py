"""Validation of risk measures and of the default model against what became of the loans."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions import rules
from creditlens.operators.discrimination import separation
from creditlens.plans import models, sqltext
from creditlens.sources import store

# Each measure as a number that is higher for riskier loans.
MEASURES = {
    "grade": f"CASE WHEN grade IN {sqltext.GRADES} THEN ascii(grade) END",
    "fico_range_low": "-fico_range_low",
    "dti_clean": "dti_clean",
    "int_rate_clean": "int_rate_clean",
}


def score_discrimination(loans: DataFrame) -> DataFrame:
    """How well grade, credit score, DTI and interest rate each tell charged-off from repaid loans.

    One row per measure, also where no loan has it: loans used, area under the ROC curve and
    Kolmogorov-Smirnov distance. Loans that are neither charged off nor fully paid are left out.
    """
    finished = loans.where(F.col("loan_status").isin(*models.FINISHED_STATUSES))
    values = [F.struct(F.lit(k).alias("measure"), F.expr(x).cast("decimal(12,4)").alias("value")) for k, x in MEASURES.items()]
    rows = finished.select(rules.charge_off_filter("loan_status").alias("bad"), F.inline(F.array(*values)))
    found = separation(rows, "measure", "value", "bad")
    names = loans.sparkSession.createDataFrame([(k,) for k in MEASURES], "measure string")
    loans_used = [F.coalesce(f"{x}_rows", F.lit(0)).cast("long").alias(f"{x}_loans") for x in ("bad", "good")]
    return names.join(found, "measure", "left").select("measure", *loans_used, "auc", "ks").orderBy("measure")


# ---------------------------------------------------------------- walk-forward test of the default model

# Typical value and spread of each feature: they keep the equations well conditioned and leave the solution as it is.
CENTRES, SPREADS = (13.0, 18.0, 700.0), (5.0, 10.0, 30.0)
LEAST_LABELS, MOST_STEPS, STILL = 30, 50, 1e-10


def _scaled() -> list[Column]:
    return [F.lit(1.0), *((F.col(x) - m) / s for x, m, s in zip(models.FEATURES, CENTRES, SPREADS))]


def _logit(model: Column, inputs: list[Column]) -> Column:
    return sum((model[i] * x for i, x in enumerate(inputs[1:], 1)), model[0])


def _models(beta: dict[int, np.ndarray]) -> Column:
    return F.array(*(F.struct(F.lit(year).alias("test_year"), F.array(*map(F.lit, b.tolist())).alias("b")) for year, b in sorted(beta.items())))


def _newton_sums(rows: DataFrame, beta: dict[int, np.ndarray]) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Log-likelihood, gradient and information of every year's model over all earlier years, in one pass."""
    n = len(models.TERMS)
    each = rows.select("*", F.inline(F.filter(_models(beta), lambda m: m["test_year"] > F.col("vintage_year"))))
    inputs = [F.col(f"x{i}") for i in range(n)]
    z = each.select("test_year", "label", *(x.alias(f"x{i}") for i, x in enumerate(_scaled())), _logit(F.col("b"), _scaled()).alias("z"))
    z = z.withColumn("p", 1 / (1 + F.exp(-F.col("z"))))
    likelihood = F.col("label") * F.col("z") - F.greatest("z", F.lit(0.0)) - F.log1p(F.exp(-F.abs("z")))
    weight = F.col("p") * (1 - F.col("p"))
    corner = [(i, j) for i in range(n) for j in range(i, n)]
    sums = [likelihood, *((F.col("label") - F.col("p")) * x for x in inputs), *(weight * inputs[i] * inputs[j] for i, j in corner)]
    found = {}
    for row in z.groupBy("test_year").agg(*(F.sum(x).alias(f"s{i}") for i, x in enumerate(sums))).collect():  # one row per year
        information = np.zeros((n, n))
        for (i, j), x in zip(corner, row[2 + n :]):
            information[i, j] = information[j, i] = x
        found[row[0]] = row[1], np.array(row[2 : 2 + n]), information
    return found


def fit_by_year(rows: DataFrame, years: list[int]) -> dict[int, np.ndarray]:
    """The default model of every year in ``years``, fitted on the rows of all earlier years only.

    rows: vintage_year, label and the features as doubles. Unpenalised maximum likelihood by Newton's method,
    all years at once: each step is one aggregation over the rows, and a step that
    lowers a model's likelihood is halved. Coefficients belong to the scaled features.
    """
    beta = {year: np.zeros(len(models.TERMS)) for year in years}
    step = {year: np.zeros(len(models.TERMS)) for year in years}
    best = dict.fromkeys(years, -np.inf)
    moving = set(years)
    for _ in range(MOST_STEPS):
        if not moving:
            break
        for year, (likelihood, gradient, information) in _newton_sums(rows, {y: beta[y] for y in moving}).items():
            if likelihood < best[year] - 1e-9 * abs(best[year]):
                step[year] = step[year] / 2
                beta[year] = beta[year] - step[year]
            else:
                best[year] = likelihood
                step[year] = np.linalg.lstsq(information, gradient, rcond=None)[0]
                beta[year] = beta[year] + step[year]
            if np.abs(step[year]).max() < STILL:
                moving.discard(year)
    return beta


def default_model_backtest(loans: DataFrame) -> DataFrame:
    """Walk-forward test of the default model: each issue year is scored by a model of the years before it.

    One row per year whose earlier years have at least 30 loans of either outcome: loans trained on and tested, mean predicted and observed
    default rate, and the area under the ROC curve (null where all loans of the year ended alike).
    """
    spark = loans.sparkSession
    features = [F.col(x).cast("double").alias(x) for x in models.FEATURES]
    rows = store.checkpointed(models.training_rows(loans).where("vintage_year is not null").select("vintage_year", "label", *features))
    trained, before = {}, np.zeros(2, np.int64)
    labels = rows.groupBy("vintage_year").agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).orderBy("vintage_year")
    for year, *ended in labels.collect():  # one row per issue year
        if before.min() >= LEAST_LABELS:
            trained[year] = int(before.sum())
        before += ended
    if not trained:
        return spark.createDataFrame([], "test_year int, rows_trained long, rows_tested long, mean_pd double, observed_rate double, auc double")
    fitted = fit_by_year(rows, list(trained))
    scored = rows.select("*", F.inline(F.filter(_models(fitted), lambda m: m["test_year"] == F.col("vintage_year"))))
    scored = scored.select("test_year", "label", (F.col("label") == 1).alias("bad"), (1 / (1 + F.exp(-_logit(F.col("b"), _scaled())))).alias("pd"))
    years = scored.groupBy("test_year").agg(F.count("*").alias("rows_tested"), F.avg("pd").alias("mean_pd"), F.avg("label").alias("observed_rate"))
    sizes = spark.createDataFrame(list(trained.items()), "test_year int, rows_trained long")
    ranked = separation(scored, "test_year", "pd", "bad").select("test_year", "auc")
    columns = ("test_year", "rows_trained", "rows_tested", "mean_pd", "observed_rate", "auc")
    return sizes.join(years, "test_year").join(ranked, "test_year").select(*columns).orderBy("test_year")


# ---------------------------------------------------------------- reference SQL (DuckDB)

SCORE_DISCRIMINATION_SQL = sqltext.with_clean(f"""
, rows AS (
  SELECT unnest(['grade', 'fico_range_low', 'dti_clean', 'int_rate_clean']) AS measure,
         unnest([CASE WHEN grade IN {sqltext.GRADES} THEN ascii(grade) END::DOUBLE, -fico_range_low::DOUBLE, dti_clean::DOUBLE, int_rate_clean::DOUBLE]) AS v,
         loan_status <> 'Fully Paid' AS bad
  FROM clean WHERE loan_status IN ('Fully Paid', 'Charged Off', 'Default'))
, counts AS (SELECT measure, v, count(*) FILTER (bad) AS b, count(*) FILTER (NOT bad) AS g FROM rows WHERE v IS NOT NULL GROUP BY ALL)
, totals AS (SELECT measure, sum(b) AS bs, sum(g) AS gs FROM counts GROUP BY measure)
, auc AS (SELECT x.measure, sum(x.b * y.g * CASE WHEN x.v > y.v THEN 1 WHEN x.v = y.v THEN 0.5 ELSE 0 END) AS won
          FROM counts x JOIN counts y ON x.measure = y.measure GROUP BY x.measure)
, ks AS (SELECT measure, max(abs(cb / bs - cg / gs)) AS ks FROM (
           SELECT measure, v, sum(b) OVER o AS cb, sum(g) OVER o AS cg FROM counts WINDOW o AS (PARTITION BY measure ORDER BY v)) JOIN totals USING (measure)
         GROUP BY measure)
SELECT measure, bs::BIGINT AS bad_loans, gs::BIGINT AS good_loans, (won / (bs * gs))::DOUBLE AS auc, ks::DOUBLE AS ks
FROM totals JOIN auc USING (measure) JOIN ks USING (measure)""")
