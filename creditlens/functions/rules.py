"""Business classifiers of the risk reports.

All text matching is exact: case and spaces matter, so 'charged off' or 'Charged Off '
are not charge-offs.  A caller with mixed-case data can normalise or collate first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loan statuses that count as a charge-off.
CHARGE_OFF_STATUSES = ("Charged Off", "Default")
# Grades of the benchmark population, best to worst.
GRADES = ("A", "B", "C", "D", "E", "F", "G")
# Non-performing asset buckets by severity, most severe first, with their statuses.
NPA_DOUBTFUL_STATUS = "Late (31-120 days)"
NPA_SUBSTANDARD_STATUS = "Late (16-30 days)"
NPA_BUCKETS = ("Loss", "Doubtful", "Substandard")
# Statuses a servicing event may carry.
KNOWN_STATUSES = (
    "Current",
    "In Grace Period",
    "Late (16-30 days)",
    "Late (31-120 days)",
    "Default",
    "Charged Off",
    "Fully Paid",
)
# Delinquent statuses: a payment is missed but the loan is not charged off; a move from
# one of these back to 'Current' is a cure.
DELINQUENT_STATUSES = ("In Grace Period", "Late (16-30 days)", "Late (31-120 days)")
CURED_STATUS = "Current"
# Borrower risk tiers: (credit score floor, DTI ceiling) for Low Risk,
# (credit score floor, DTI ceiling) below/above which a loan is High Risk.
LOW_RISK_FICO, LOW_RISK_DTI = 720, 15
HIGH_RISK_FICO, HIGH_RISK_DTI = 660, 30


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_charge_off(status="loan_status") -> Column:
    """True for exactly 'Charged Off' or 'Default'; false otherwise, null status included."""
    return F.coalesce(_col(status).isin(*CHARGE_OFF_STATUSES), F.lit(False))


def charge_off_filter(status="loan_status") -> Column:
    """Row filter keeping charge-offs.  A plain ``IN`` (null drops the row, as in
    ``is_charge_off``), so Parquet scans can push it down."""
    return _col(status).isin(*CHARGE_OFF_STATUSES)


def is_delinquent(status="loan_status") -> Column:
    """True for exactly one of the delinquent statuses; false otherwise, null included."""
    return F.coalesce(_col(status).isin(*DELINQUENT_STATUSES), F.lit(False))


def charge_off_flag(status="loan_status") -> Column:
    """1 for a charge-off, else 0 (null status gives 0), as ``int``."""
    return F.when(is_charge_off(status), 1).otherwise(0)


def risk_tier(fico="fico_range_low", dti="dti_clean") -> Column:
    """'Low Risk', 'Medium Risk' or 'High Risk'; null when either input is null."""
    f, d = _col(fico), _col(dti)
    return (
        F.when(f.isNull() | d.isNull(), F.lit(None).cast("string"))
        .when((f >= LOW_RISK_FICO) & (d <= LOW_RISK_DTI), "Low Risk")
        .when((f < HIGH_RISK_FICO) | (d > HIGH_RISK_DTI), "High Risk")
        .otherwise("Medium Risk")
    )


def npa_bucket(status="loan_status") -> Column:
    """'Loss', 'Doubtful' or 'Substandard' by exact status; null for performing loans."""
    s = _col(status)
    return (
        F.when(s.isin(*CHARGE_OFF_STATUSES), "Loss")
        .when(s == NPA_DOUBTFUL_STATUS, "Doubtful")
        .when(s == NPA_SUBSTANDARD_STATUS, "Substandard")
    )


def npa_severity(bucket="npa_bucket") -> Column:
    """Sort key of a bucket, most severe first."""
    b = _col(bucket)
    return F.when(b == "Loss", 1).when(b == "Doubtful", 2).when(b == "Substandard", 3)


def benchmark_flag(above: Column) -> Column:
    """'Above Benchmark' when strictly above; a tie is 'Below Benchmark'."""
    return F.when(above, "Above Benchmark").otherwise("Below Benchmark")
