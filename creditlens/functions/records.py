"""Comparing whole records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fingerprint(df: DataFrame) -> Column:
    """128 bits that tell the records of ``df`` apart, all columns compared and nulls equal.

    Times count as microseconds: JSON would drop digits and depend on the session's time zone.
    """
    packed = F.struct(*[F.unix_micros(c).alias(c) if kind == "timestamp" else F.col(c) for c, kind in df.dtypes])
    return F.unhex(F.substring(F.sha2(F.to_json(packed, {"ignoreNullFields": "false"}), 256), 1, 32))
