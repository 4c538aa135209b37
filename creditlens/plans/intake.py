"""From raw delivery files to the risk reports, with every file's control total checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.plans.runs import portfolio_reports_run
from creditlens.sources import csv_delivery, store

# A footer in which the lender states what the file's loans add up to.
CONTROL_LINE = r"\ATotal amount funded in policy code [0-9]+: ([0-9]+)\z"


def _with_control_totals(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """File names, and all records as typed loan rows with ``declared``: the amount of a control line, null for loans."""
    headers, records = csv_delivery.read_records(lines)
    filled = F.size(F.filter("fields", lambda x: F.coalesce(x, F.lit("")) != ""))
    stated = F.regexp_extract(F.coalesce(F.col("fields")[0], F.lit("")), CONTROL_LINE, 1)
    declared = F.when((filled == 1) & (stated != ""), stated).cast("decimal(38,0)")
    return headers.select("file_name"), records.select("file_name", *csv_delivery.loan_columns(), declared.alias("declared"))


def check_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Loan records, their funded total, the declared total and the outcome of every file.

    A file whose declared total is not what its loans add up to is 'Rejected', one without any 'Unchecked'.
    """
    loans = F.col("declared").isNull()
    sums = records.groupBy("file_name").agg(
        F.count_if(loans).alias("records"),
        F.sum(F.when(loans, F.col("funded_amnt"))).alias("funded_total"),
        F.sum("declared").cast("decimal(38,2)").alias("declared_total"),
    )
    outcome = F.when(F.col("declared_total").isNull(), "Unchecked").when(F.col("declared_total") == F.col("funded_total"), "Accepted").otherwise("Rejected")
    return (
        files.join(sums, "file_name", "left")
        .withColumn("records", F.coalesce("records", F.lit(0)).cast("long"))
        .withColumn("funded_total", F.coalesce("funded_total", F.lit(0)).cast("decimal(38,2)"))
        .select("file_name", "records", "funded_total", "declared_total", outcome.alias("outcome"))
    )


def delivery_intake_run(lines: DataFrame, root: str) -> DataFrame:
    """Check all delivery files (file_name, line_no, line), load those that pass and write the six risk reports.

    Below ``root``: ``file_checks`` (the result, one row per file), ``loan_table`` with the loans of all files but
    the rejected ones, ``set_aside`` with every record of those, and ``reports``. Each table is written once;
    a run that stopped goes on with the first table that isn't whole, and a finished run changes nothing. A
    file that lacks a required column, or never closes a quote, stops the run before anything is written.
    """
    spark = lines.sparkSession

    def table(name: str, build) -> DataFrame:
        path = f"{root}/{name}"
        if not store.is_complete(spark, path):
            store.replace_table(build(), path)
        return store.read_table(spark, path)

    if not store.is_complete(spark, f"{root}/parsed_records"):
        files, records = _with_control_totals(lines)
        table("file_names", lambda: files)
        table("parsed_records", lambda: records)
    files, records = (store.read_table(spark, f"{root}/{x}") for x in ("file_names", "parsed_records"))
    checks = table("file_checks", lambda: check_files(files, records))
    outcomes = checks.select("file_name", "outcome")
    loans = table("loan_table", lambda: records.where("declared is null").join(outcomes.where("outcome != 'Rejected'"), "file_name", "left_semi").drop("declared"))
    table("set_aside", lambda: records.join(outcomes.where("outcome = 'Rejected'"), "file_name", "left_semi"))
    portfolio_reports_run(loans, f"{root}/reports")
    return checks
