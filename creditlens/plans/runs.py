"""Jobs that write: the report run, the stored clean table, CSV exports, the
incremental monthly trend and the current-loan upsert.

All of them are restartable.  A table is complete once Spark's commit protocol wrote
its ``_SUCCESS`` marker; merges and incremental loads commit through a versioned
table (see :mod:`creditlens.sources.versioned`), so a stop at any point leaves either
the old or the new content, never a mix.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions import parsing
from creditlens.functions.records import fingerprint
from creditlens.operators import segments as seg
from creditlens.plans import clean as clean_plan
from creditlens.plans import reports
from creditlens.sources import store
from creditlens.sources.partitions import PART, KeyedTable, append_new, named_partitions, read_partitions
from creditlens.sources.tables import RAW_LOAN_TYPES
from creditlens.sources.versioned import VersionedTable

# The six risk reports with their default settings, in report order.
REPORTS = (
    ("grade_benchmark", reports.grade_benchmark),
    ("vintage_cohorts", reports.vintage_cohorts),
    ("risk_tier_pricing", reports.risk_tier_pricing),
    ("state_concentration", reports.state_concentration),
    ("npa_recovery", reports.npa_recovery),
    ("monthly_trend", reports.monthly_trend),
)

CLEAN_SCHEMA = (
    "id string, loan_amnt decimal(18,2), funded_amnt decimal(18,2), grade string, loan_status string, "
    "int_rate_clean decimal(8,4), issue_d string, vintage_year int, issue_month date, addr_state string, "
    "dti_clean decimal(10,4), fico_range_low int, total_pymnt decimal(24,8), recoveries decimal(24,8)"
)


def _counts(spark: SparkSession, named_paths) -> DataFrame:
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), F.col("row_count")
        )
        for name, path in named_paths
    ]
    return reduce(DataFrame.unionByName, parts)


def portfolio_reports_run(raw: DataFrame, root: str) -> DataFrame:
    """Clean the loan table once, then write the six reports, each to its own table.

    Restartable: a report whose table is complete is skipped, a partly written one is
    replaced, so a run stopped part way and started again ends with the tables of one
    uninterrupted run.  Rerunning a finished run changes nothing.  Returns one row per
    report with the rows written.
    """
    spark = raw.sparkSession
    clean_path = f"{root}/clean_loans"
    if not store.is_complete(spark, clean_path):
        store.replace_table(clean_plan.clean_loans(raw), clean_path)
    loans = spark.read.schema(CLEAN_SCHEMA).parquet(clean_path)
    written = []
    for name, report in REPORTS:
        path = f"{root}/{name}"
        if not store.is_complete(spark, path):
            store.replace_table(report(loans).coalesce(1), path)
        written.append((name, path))
    return _counts(spark, written)


def clean_table_store(raw: DataFrame, path: str) -> DataFrame:
    """Store the clean loan table partitioned by issue year and return it read back.

    Rerunning replaces the table, so its content never doubles; a reader filtering on
    ``vintage_year`` reads only the matching partition folders.
    """
    spark = raw.sparkSession
    loans = clean_plan.clean_loans(raw).hint("rebalance", F.col("vintage_year"))  # few files per year, large years split
    store.replace_table(loans, path, partition_by="vintage_year")
    return read_clean_table(spark, path)


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored clean table with its 14 columns in view order."""
    cols = [c.split(" ")[0] for c in CLEAN_SCHEMA.split(", ")]
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*cols)


CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def report_csv_export(raw: DataFrame, root: str) -> DataFrame:
    """Write the six reports as one headed CSV file each, in report row order.

    Fields are quoted only when they hold a comma, quote or line break; null is an empty
    field.  Rerunning replaces the files.  Returns rows written per report.
    """
    spark = raw.sparkSession
    loans = store.checkpointed(clean_plan.clean_loans(raw))  # cleaned once for all six
    counts = []
    for name, report in REPORTS:
        path = f"{root}/{name}"
        df = report(loans)
        df.coalesce(1).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
        counts.append((name, path))
    parts = [
        spark.read.options(header="true").csv(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), F.col("row_count")
        )
        for name, path in counts
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- incremental monthly trend


def _month_bounds(month: str):
    y, m = map(int, month.split("-"))
    start = dt.datetime(y, m, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(y + (m == 12), m % 12 + 1, 1, tzinfo=dt.timezone.utc)
    return start, end


def in_months(col: str, months) -> F.Column:
    conds = []
    for m in months:
        start, end = _month_bounds(m)
        conds.append((F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end)))
    return reduce(lambda a, b: a | b, conds)


def load_months(raw: DataFrame) -> dict[str, str]:
    """UTC load months ('YYYY-MM') of the loan table, oldest first, with a mark that changes with what the trend reads of them."""
    m = parsing.month_key(parsing.utc_month_start("loaded_at"))
    content = F.pmod(F.xxhash64(F.col("id").isNull(), "loan_status", "issue_d"), F.lit(1 << 31))
    months = raw.groupBy(m.alias("m")).agg(F.count(F.lit(1)).alias("n"), F.sum(content).alias("h")).orderBy("m")
    return {r.m: f"{r.n}-{r.h}" for r in months.collect()}


class IncrementalMonthlyTrend:
    """Per-issue-month totals kept as state and refreshed one load month at a time.

    Each load month's records are cleaned and counted per issue month; the commit records
    which load months are in and a mark of their records.  A month whose records have
    changed since is counted again and replaces its earlier totals.  Late records add to
    the months they were issued in.  The report is computed from the stored totals only.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.state = VersionedTable(spark, root)

    def apply(self, raw: DataFrame, max_batches: int | None = None) -> list[str]:
        """Apply pending load months, oldest first, in one commit; return the months applied.

        ``max_batches`` limits how many months one call applies (one commit per call).
        """
        done = set(self.state.batches)
        marks = load_months(raw)
        pending = [m for m, mark in marks.items() if f"{m}:{mark}" not in done][: max_batches if max_batches else None]
        if not pending:
            return []
        batch = clean_plan.parsed_loans(raw.where(in_months("loaded_at", pending)))
        batch = batch.withColumn("load_month", parsing.month_key(parsing.utc_month_start("loaded_at")))
        batch = batch.where(F.col("issue_month").isNotNull())
        totals = seg.summarize(batch, ["load_month", "issue_month"]).select("load_month", "issue_month", "n", "k")
        current = self.state.current()
        if current is not None:
            totals = totals.unionByName(current.where(~F.col("load_month").isin(pending)))
        self.state.commit({"data": totals.coalesce(1)}, batches=[f"{m}:{marks[m]}" for m in pending])
        return pending

    def report(self, window: int = 3) -> DataFrame:
        totals = self.state.current()
        if totals is None:
            totals = self.spark.createDataFrame([], "issue_month date, n bigint, k bigint")
        totals = totals.groupBy("issue_month").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        g = seg.with_trend(totals, "issue_month", "k", rows=window)
        return g.select(
            parsing.month_key("issue_month").alias("loan_month"), *reports.trend_columns()
        ).orderBy("loan_month")


# ---------------------------------------------------------------- current-loan upsert

UPSERT_OUTPUT = (
    "id",
    "loan_amnt",
    "funded_amnt",
    "grade",
    "loan_status",
    "int_rate",
    "issue_d",
    "addr_state",
    "dti",
    "fico_range_low",
    "total_pymnt",
    "recoveries",
    "loaded_at",
)


def load_batches(raw: DataFrame) -> list[list[str]]:
    """Load months ('YYYY-MM', UTC) in batches of whole years, smallest years first.

    A merge rewrites what is stored already. Every batch but the last has at least as many records as all before
    it, so merging them in turn into a new table rewrites at most two rows for each record, however many years there are.
    """
    month = parsing.month_key(parsing.utc_month_start("loaded_at"))
    years: dict[str, list] = {}
    for r in raw.groupBy(month.alias("m")).agg(F.count(F.lit(1)).alias("n")).orderBy("m").collect():
        years.setdefault(r.m[:4], []).append(r)
    batches, batch, stored, size = [], [], 0, 0
    for months in sorted(years.values(), key=lambda x: sum(r.n for r in x)):
        batch, size = batch + [r.m for r in months], size + sum(r.n for r in months)
        if size >= stored:
            batches.append(batch)
            batch, stored, size = [], stored + size, 0
    return [*batches, batch] if batch else batches


class LoanBookUpsert:
    """A current-loan table keyed by id, merged from batches of raw loan records.

    Per id the kept record has the greatest ``loaded_at``, then the greatest
    ``total_pymnt`` (null lowest), then the greatest ``loan_status`` (null lowest).
    The choice is a ``max`` over a struct, so merging is associative, commutative and
    idempotent: the result does not depend on batch order or size, and a repeated batch
    changes nothing.  Fingerprints of distinct records are kept beside the table to count
    versions per id.  A merge reads and writes only the partitions of its batch's ids.
    """

    SEEN_SCHEMA = f"id string, fp binary, {PART} int"

    def __init__(self, spark: SparkSession, root: str, parts: int | None = None):
        self.spark, self.seen_path = spark, f"{root}/seen"
        kinds = {**RAW_LOAN_TYPES, "loaded_at": "timestamp"}
        self.current = KeyedTable(spark, f"{root}/current", ", ".join(f"{c} {kinds[c]}" for c in UPSERT_OUTPUT), "id", parts)

    @staticmethod
    def _latest(records: DataFrame) -> DataFrame:
        order = ["loaded_at", "total_pymnt", "loan_status"]
        rest = [c for c in UPSERT_OUTPUT if c not in order and c != "id"]
        best = records.groupBy("id").agg(F.max(F.struct(*order, *rest)).alias("r"))
        return best.select("id", *[F.col(f"r.{c}").alias(c) for c in UPSERT_OUTPUT if c != "id"])

    def merge(self, batch: DataFrame) -> None:
        rows = batch.where(F.col("id").isNotNull())
        seen = rows.select("id", fingerprint(batch).alias("fp"), self.current.part().alias(PART))
        if parts := named_partitions(seen, PART):
            append_new(seen, self.seen_path, self.SEEN_SCHEMA, PART, ["id", "fp"], parts)
            self.current.merge(rows.select(*UPSERT_OUTPUT), self._latest, parts)

    def table(self) -> DataFrame:
        seen = read_partitions(self.spark, self.seen_path, self.SEEN_SCHEMA, PART)
        versions = seen.groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
        return self.current.read().join(versions, "id").select(*UPSERT_OUTPUT, "versions")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_REPORT_SQL = (
    ("grade_benchmark", reports.GRADE_BENCHMARK_SQL),
    ("vintage_cohorts", reports.VINTAGE_COHORTS_SQL),
    ("risk_tier_pricing", reports.RISK_TIER_PRICING_SQL),
    ("state_concentration", reports.STATE_CONCENTRATION_SQL),
    ("npa_recovery", reports.NPA_RECOVERY_SQL),
    ("monthly_trend", reports.MONTHLY_TREND_SQL),
)

# Rows per report of one full run: the same for the report tables and the CSV export.
REPORT_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({sql})" for name, sql in _REPORT_SQL
)

_UPSERT_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ("loaded_at", "total_pymnt", "loan_status", "loan_amnt", "funded_amnt", "grade", "int_rate",
              "issue_d", "addr_state", "dti", "fico_range_low", "recoveries")
)

LOAN_BOOK_UPSERT_SQL = f"""
WITH r AS (SELECT * FROM loan_book WHERE id IS NOT NULL)
, k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_UPSERT_ORDER}) AS rn FROM r)
, v AS (SELECT id, count(*) AS versions FROM (SELECT DISTINCT * FROM r) GROUP BY id)
SELECT k.id, loan_amnt, funded_amnt, grade, loan_status, int_rate, issue_d, addr_state, dti, fico_range_low,
       total_pymnt, recoveries, loaded_at, v.versions
FROM k JOIN v ON v.id = k.id WHERE rn = 1"""
