"""How well a value separates two kinds of rows, exactly and without ranking rows in one task.

Rows are first counted per distinct value, on each task before the shuffle. The counts are put in order
over range partitions; running totals within a range, plus the totals of the ranges before it, give
every value the rows below it. A group whose values are nearly all distinct is thus spread over
many tasks, and so is a single group that holds all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.sources import store


def _product(a: Column, b: Column) -> Column:
    """Product of two counts as a whole number of up to 38 digits."""
    return a.cast("decimal(19,0)") * b.cast("decimal(18,0)")


def separation(rows: DataFrame, group: str, value: str, bad: str) -> DataFrame:
    """Area under the ROC curve and Kolmogorov-Smirnov distance of ``value`` per ``group``.

    ``bad`` is true for the rows that higher values should point to, false for the others; rows with a null in any of the
    three columns take no part. Returns group, bad_rows, good_rows, auc (the chance that a random bad row has a higher
    value than a random good one, equal values counting half) and ks (the largest difference between the shares of bad
    and good rows up to any value); both are null where a group lacks bad or good rows. The counts per value are
    written once, when this is called.
    """
    held = rows.where(F.col(group).isNotNull() & F.col(value).isNotNull() & F.col(bad).isNotNull())
    counts = held.groupBy(F.col(group).alias("_group"), F.col(value).alias("_value")).agg(
        F.count_if(F.col(bad)).alias("_bad"), F.count_if(~F.col(bad)).alias("_good")
    )
    ranged = store.checkpointed(counts.repartitionByRange("_group", "_value").withColumn("_range", F.spark_partition_id()))
    # One row per group and range: what each range adds, and what lies below it.
    sums = ranged.groupBy("_group", "_range").agg(F.sum("_bad").alias("_b"), F.sum("_good").alias("_g"))
    order, whole = Window.partitionBy("_group").orderBy("_range"), Window.partitionBy("_group")
    sums = sums.select(
        "_group", "_range",
        (F.sum("_b").over(order) - F.col("_b")).alias("_bad_before"), (F.sum("_g").over(order) - F.col("_g")).alias("_good_before"),
        F.sum("_b").over(whole).alias("_all_bad"), F.sum("_g").over(whole).alias("_all_good"),
    )
    within = Window.partitionBy("_group", "_range").orderBy("_value")
    placed = ranged.withColumn("_upto_bad", F.sum("_bad").over(within)).withColumn("_upto_good", F.sum("_good").over(within))
    placed = placed.join(sums, ["_group", "_range"])
    upto_bad, upto_good = F.col("_upto_bad") + F.col("_bad_before"), F.col("_upto_good") + F.col("_good_before")
    won = _product(2 * upto_good - F.col("_good"), F.col("_bad"))  # twice the good rows below, and once those beside
    apart = F.abs(_product(upto_bad, F.col("_all_good")) - _product(upto_good, F.col("_all_bad")))
    totals = placed.groupBy("_group").agg(
        F.sum("_bad").alias("bad_rows"), F.sum("_good").alias("good_rows"), F.sum(won).alias("_won"), F.max(apart).alias("_apart")
    )
    pairs = F.nullif(_product(F.col("bad_rows"), F.col("good_rows")).cast("double"), F.lit(0.0))
    return totals.select(
        F.col("_group").alias(group), "bad_rows", "good_rows",
        (F.col("_won").cast("double") / (2 * pairs)).alias("auc"), (F.col("_apart").cast("double") / pairs).alias("ks"),
    )
