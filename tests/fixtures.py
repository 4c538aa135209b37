"""Small hand-checkable loan tables built by the tests (all values invented)."""

from decimal import Decimal

from pyspark.sql import SparkSession

RAW_SCHEMA = (
    "id string, loan_amnt decimal(18,2), funded_amnt decimal(18,2), grade string, "
    "loan_status string, int_rate string, issue_d string, addr_state string, dti string, "
    "fico_range_low int, total_pymnt decimal(24,8), recoveries decimal(24,8)"
)

# Eleven invented loans; None is a missing value.
ELEVEN = [
    ("1", 1000, 1000, "A", "Fully Paid", "6.00%", "Nov-2014", "CA", "15", 720, 1100, 0),
    ("2", 2000, 2000, "A", "Current", "7.01", "Dec-2014", "CA", "15.01", 720, 500, 0),
    ("3", 3000, 3000, "B", "Charged Off", "10.00%", "Dec-2014", "NY", "30", 660, 1000, 300),
    ("4", 4000, 3000, "B", "Default", "12.00%", "Jan-2015", "NY", "30.01%", 750, 4500, 0),
    ("5", 5000, 5000, "C", "Charged Off", "15.00%", "Jan-2015", "TX", "10", 659, None, 500),
    ("6", 1000, 1000, "C", "Late (31-120 days)", None, "Jan-2015", "TX", None, 640, 200, 0),
    ("7", 2000, 2000, "C", "Late (16-30 days)", "14.00%", "Apr-2015", "FL", "5", 719, 400, 0),
    ("8", 1000, 1000, "H", "Charged Off", "20.00%", "Jan-2016", None, "20", None, 100, 50),
    ("9", 1000, 1000, "A", None, "8.00%", None, "FL", "1", 800, 0, 0),
    (None, 9000, 9000, "G", "Charged Off", "30.00%", "Jan-2016", "CA", "40", 600, 0, 0),
    ("11", 1000, 1000, "B", "Current", "11.00%", "Jan-2016", "CA", "20", 700, 100, 0),
]


def _dec(v):
    return None if v is None else Decimal(v)


def raw_loans(spark: SparkSession, rows=ELEVEN):
    typed = [
        (r[0], _dec(r[1]), _dec(r[2]), *r[3:9], r[9], _dec(r[10]), _dec(r[11])) for r in rows
    ]
    return spark.createDataFrame(typed, RAW_SCHEMA)


def rows_of(df):
    """Result rows as tuples of plain Python values, decimals as strings."""
    out = []
    for row in df.collect():
        out.append(tuple(str(v) if isinstance(v, Decimal) else v for v in row))
    return out
