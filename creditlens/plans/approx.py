"""Approximate aggregates and sampling.

Sketches keep a fixed-size state per group (HyperLogLog++ for distinct counts, a
Greenwald-Khanna summary for quantiles), merged map-side like any partial aggregate,
so a group holding a third of the book costs no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions import parsing, rules


def approx_distinct_borrowers_by_state(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct borrowers per state (HyperLogLog++, ``rsd`` relative error)."""
    pop = parsed.where(F.col("addr_state").isNotNull() & F.col("member_id").isNotNull())
    g = pop.groupBy("addr_state").agg(
        F.approx_count_distinct("member_id", rsd).cast("double").alias("approx_borrowers"),
        F.count(F.lit(1)).alias("loans"),
    )
    return g.orderBy("addr_state")


def approx_quantiles_by_grade(loans: DataFrame, grades=rules.GRADES, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of DTI and credit score per grade.

    ``accuracy`` bounds the rank error by ``n / accuracy``.
    """
    pop = loans.where(F.col("grade").isin(*grades))
    qs = F.array(F.lit(0.5), F.lit(0.9))
    g = pop.groupBy("grade").agg(
        F.count(F.lit(1)).alias("loans"),
        F.percentile_approx(F.col("dti_clean").cast("double"), qs, accuracy).alias("_dti"),
        F.percentile_approx(F.col("fico_range_low").cast("double"), qs, accuracy).alias("_fico"),
    )
    return g.select(
        "grade",
        "loans",
        F.col("_dti")[0].alias("p50_dti"),
        F.col("_dti")[1].alias("p90_dti"),
        F.col("_fico")[0].alias("p50_fico"),
        F.col("_fico")[1].alias("p90_fico"),
    ).orderBy("grade")


def approx_top_emp_titles(parsed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent normalised job titles with their counts.

    Counting is exact (a partial-aggregated group-by), which is well inside any error
    bound an approximate top-k could promise; only the top ``k`` rows are returned.
    """
    titled = parsed.select(parsing.title_key("emp_title").alias("title_key")).where(
        F.col("title_key").isNotNull()
    )
    g = titled.groupBy("title_key").agg(F.count(F.lit(1)).cast("double").alias("approx_loans"))
    return g.orderBy(F.desc("approx_loans"), "title_key").limit(k)


def stratified_loan_sample(loans: DataFrame, fraction: float = 0.01, seed: int = 42, grades=rules.GRADES) -> DataFrame:
    """A reproducible sample keeping each row of every grade with probability ``fraction``.

    Rows are drawn independently (repeated rows too) by a hash of the seed, their file's name
    and their place in it, so the same files and seed give the same sample however the files
    are split over tasks. ``loans`` must come straight from Parquet files.
    """
    drawn = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    share = drawn.bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    sample = loans.where(F.col("grade").isin(*grades) & (share < fraction))
    return sample.select("id", "grade", "loan_status", "funded_amnt", "vintage_year")
