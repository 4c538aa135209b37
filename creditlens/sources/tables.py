"""Reading the portfolio's tables.

A portfolio folder holds one Parquet dataset per table: ``loan_book`` (the raw export,
one row per loan record), ``loan_status_feed`` (servicing events) and ``loan_files``
(raw CSV delivery files, one row per text line).  Readers return lazy DataFrames, so a
report that needs four columns reads only those four from the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOAN_BOOK = "loan_book"
STATUS_FEED = "loan_status_feed"
LOAN_FILES = "loan_files"

# The twelve raw columns the cleaning view needs, in the view's order.
REQUIRED_LOAN_COLUMNS = (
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
)

# Spark types of the required raw columns after typing.
RAW_LOAN_TYPES = {
    "id": "string",
    "loan_amnt": "decimal(18,2)",
    "funded_amnt": "decimal(18,2)",
    "grade": "string",
    "loan_status": "string",
    "int_rate": "string",
    "issue_d": "string",
    "addr_state": "string",
    "dti": "string",
    "fico_range_low": "int",
    "total_pymnt": "decimal(24,8)",
    "recoveries": "decimal(24,8)",
}

FEED_COLUMNS = ("event_id", "loan_id", "loan_status", "total_pymnt", "recoveries", "event_time", "received_at")


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a portfolio folder (local path or URI)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily scan one Parquet table of a portfolio folder."""
    return spark.read.parquet(table_path(base_dir, name))


def loan_book(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LOAN_BOOK)


def status_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, STATUS_FEED)


def loan_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LOAN_FILES)


def require_columns(df: DataFrame, columns=REQUIRED_LOAN_COLUMNS, what: str = "loan table") -> DataFrame:
    """Fail with the names of any required columns ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a lazy relation under ``name`` for SQL users; no rows move."""
    df.createOrReplaceTempView(name)
    return df


def scan_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read a catalog table or view, optionally from a named database."""
    return spark.table(f"{database}.{name}" if database else name)
