"""The clean loan view that every report reads.

Drops rows without an id (repeated rows and repeated ids are all kept) and types the
export's text columns.  The view is a projection over a filter, so it fuses into the
scan stage of whatever report reads it; no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions import parsing
from creditlens.plans import sqltext
from creditlens.sources.tables import RAW_LOAN_TYPES

CLEAN_COLUMNS = (
    "id",
    "loan_amnt",
    "funded_amnt",
    "grade",
    "loan_status",
    "int_rate_clean",
    "issue_d",
    "vintage_year",
    "issue_month",
    "addr_state",
    "dti_clean",
    "fico_range_low",
    "total_pymnt",
    "recoveries",
)

PARSED_COLUMNS = ("int_rate_clean", "dti_clean", "vintage_year", "issue_month")


def with_parsed_columns(raw: DataFrame) -> DataFrame:
    """All raw columns, the required ones in their typed form, plus the four parsed ones."""
    typed = [
        F.col(c).cast(RAW_LOAN_TYPES[c]).alias(c) if c in RAW_LOAN_TYPES else F.col(c)
        for c in raw.columns
    ]
    return raw.select(
        *typed,
        parsing.int_rate_clean("int_rate").alias("int_rate_clean"),
        parsing.dti_clean("dti").alias("dti_clean"),
        parsing.vintage_year("issue_d").alias("vintage_year"),
        parsing.issue_month("issue_d").alias("issue_month"),
    )


def parsed_loans(raw: DataFrame) -> DataFrame:
    """Raw loan rows with a non-null id, every raw column kept, plus the parsed columns."""
    return with_parsed_columns(raw.where(F.col("id").isNotNull()))


def clean_loans(raw: DataFrame) -> DataFrame:
    """Type the raw loan table into the 14-column clean view."""
    return parsed_loans(raw).select(*CLEAN_COLUMNS)


# Reference SQL (DuckDB) for the clean view over a table named loan_book.
CLEAN_LOANS_SQL = sqltext.CLEAN_SELECT
