"""Parsing of the loan export's free-text columns.

The export keeps interest rate, DTI and issue date as text.  These expressions type them
without any Python: every value that is not a well-formed number or date becomes null
rather than a guessed value (a blank DTI read as 0 would pass the missing-value filter
and could be rated Low Risk).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, in calendar order, as they appear in 'Dec-2015'.
MONTH_ABBREVIATIONS = "janfebmaraprmayjunjulaugsepoctnovdec"

# 'Mon-YYYY' with the month name in any case and nothing before or after it.
ISSUE_MONTH_PATTERN = r"^(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{4}\z"
FOUR_DIGITS = r"^[0-9]{4}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_text(col, precision: int, scale: int = 4) -> Column:
    """Read '13.56%', '13.56' or ' 13.56%' as ``decimal(precision, scale)``.

    Every '%' is removed and outer spaces trimmed; the number is rounded half away from
    zero to ``scale`` places.  Empty text, text that is not a number and values too large
    for the type give null.
    """
    text = F.trim(F.replace(_col(col), F.lit("%"), F.lit("")))
    return text.try_cast(f"decimal({precision},{scale})")


def int_rate_clean(col="int_rate") -> Column:
    """Interest rate in percent points, ``decimal(8,4)``."""
    return percent_text(col, 8)


def dti_clean(col="dti") -> Column:
    """Debt-to-income ratio in percent, ``decimal(10,4)``; negatives are kept."""
    return percent_text(col, 10)


def vintage_year(col="issue_d") -> Column:
    """Issue year from the last four characters when they are all digits, else null."""
    tail = F.substring(_col(col), -4, 4)
    return F.when(tail.rlike(FOUR_DIGITS), tail.cast("int"))


def issue_month(col="issue_d") -> Column:
    """First day of the issue month for text of exactly the form 'Mon-YYYY', else null."""
    c = _col(col)
    month = (F.instr(F.lit(MONTH_ABBREVIATIONS), F.lower(F.substring(c, 1, 3))) + 2) / 3
    year = F.substring(c, -4, 4).cast("int")
    return F.when(c.rlike(ISSUE_MONTH_PATTERN), F.make_date(year, month.cast("int"), F.lit(1)))


def month_key(date_col) -> Column:
    """'YYYY-MM' text of a date, which sorts as the months do."""
    return F.date_format(_col(date_col), "yyyy-MM")


def month_index(date_col) -> Column:
    """Months since year 0 of a date: consecutive months differ by one."""
    d = _col(date_col)
    return F.year(d) * 12 + F.month(d) - 1


def utc_date(ts_col) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts_col))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_month_start(ts_col) -> Column:
    """First day of an instant's month in UTC."""
    return F.trunc(utc_date(ts_col), "month")


def title_key(col="emp_title") -> Column:
    """Normalised job title: trimmed, white-space runs made one space, lower-cased.

    Null or blank titles give null.  Accents and scripts are kept.
    """
    text = F.lower(F.trim(F.regexp_replace(_col(col), r"\s+", " ")))
    return F.when(text != "", text)
