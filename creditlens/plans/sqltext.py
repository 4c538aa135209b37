"""Building blocks for the reference SQL texts that state, in DuckDB's dialect, what
several jobs return.  The test suite runs each text over the same Parquet tables and
compares it with the Spark job.

Rounding and comparisons follow the same exact integer rules as
:mod:`creditlens.functions.exact`, done in ``HUGEINT`` so that no double is involved.
"""

from __future__ import annotations

MONTHS = "janfebmaraprmayjunjulaugsepoctnovdec"
MONTH_RE = "(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{4}"


def rounded(num: str, den: str, ns: int = 0, ds: int = 0, factor: int = 1) -> str:
    """SQL for ``round(factor * num / den, 2)``, exact, half away from zero, DECIMAL(38,2)."""
    n = f"(CAST(({num}) * {10**ns} AS HUGEINT) * {factor * 100 * 10**ds})"
    d = f"NULLIF(CAST(({den}) * {10**ds} AS HUGEINT) * {10**ns}, 0)"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    return f"(CAST({signed} AS DECIMAL(36,0)) * CAST(0.01 AS DECIMAL(2,2)))::DECIMAL(38,2)"


def pct(part: str, whole: str, ps: int = 0, ws: int = 0) -> str:
    return rounded(part, whole, ps, ws, 100)


def gt(k1: str, n1: str, k2: str, n2: str) -> str:
    """Exact ``k1/n1 > k2/n2`` for positive divisors."""
    return f"(CAST({k1} AS HUGEINT) * CAST({n2} AS HUGEINT) > CAST({k2} AS HUGEINT) * CAST({n1} AS HUGEINT))"


def rate_order(k: str, n: str) -> str:
    """ORDER BY terms giving the exact descending order of ``k / n``."""
    big = 10**18
    kk = f"CAST({k} AS HUGEINT)"
    return f"({kk} * {big} // {n}) DESC, (({kk} * {big} % {n}) * {big} // {n}) DESC"


CO = "CASE WHEN loan_status IN ('Charged Off', 'Default') THEN 1 ELSE 0 END"


def year_of(col: str = "issue_d") -> str:
    return f"(CASE WHEN regexp_full_match(right({col}, 4), '[0-9]{{4}}') THEN CAST(right({col}, 4) AS INTEGER) END)"


def month_of(col: str = "issue_d") -> str:
    return f"""(CASE WHEN regexp_full_match({col}, '{MONTH_RE}')
      THEN make_date(CAST(right({col}, 4) AS INTEGER),
                     CAST((instr('{MONTHS}', lower(substr({col}, 1, 3))) + 2) // 3 AS INTEGER), 1) END)"""


def parsed(source: str = "loan_book", where: str = "id IS NOT NULL") -> str:
    """SELECT of every raw column plus the four parsed ones."""
    return f"""
    SELECT *,
      TRY_CAST(trim(replace(int_rate, '%', ''), ' ') AS DECIMAL(8,4)) AS int_rate_clean,
      TRY_CAST(trim(replace(dti, '%', ''), ' ') AS DECIMAL(10,4)) AS dti_clean,
      CASE WHEN regexp_full_match(right(issue_d, 4), '[0-9]{{4}}')
           THEN CAST(right(issue_d, 4) AS INTEGER) END AS vintage_year,
      CASE WHEN regexp_full_match(issue_d, '{MONTH_RE}')
           THEN make_date(CAST(right(issue_d, 4) AS INTEGER),
                          CAST((instr('{MONTHS}', lower(substr(issue_d, 1, 3))) + 2) // 3 AS INTEGER), 1)
      END AS issue_month
    FROM {source} {"WHERE " + where if where else ""}"""


CLEAN_SELECT = f"""
    SELECT id, loan_amnt, funded_amnt, grade, loan_status, int_rate_clean, issue_d, vintage_year,
           issue_month, addr_state, dti_clean, fico_range_low, total_pymnt, recoveries
    FROM ({parsed()})"""


def with_clean(body: str) -> str:
    return f"WITH clean AS ({CLEAN_SELECT})\n{body}"


def with_parsed(body: str) -> str:
    return f"WITH parsed AS ({parsed()})\n{body}"


def tier(fico: str = "fico_range_low", dti: str = "dti_clean") -> str:
    return f"""(CASE WHEN {fico} IS NULL OR {dti} IS NULL THEN NULL
  WHEN {fico} >= 720 AND {dti} <= 15 THEN 'Low Risk'
  WHEN {fico} < 660 OR {dti} > 30 THEN 'High Risk' ELSE 'Medium Risk' END)"""


NPA = """(CASE WHEN loan_status IN ('Charged Off', 'Default') THEN 'Loss'
  WHEN loan_status = 'Late (31-120 days)' THEN 'Doubtful'
  WHEN loan_status = 'Late (16-30 days)' THEN 'Substandard' END)"""

GRADES = "('A','B','C','D','E','F','G')"


def utc(ts: str) -> str:
    """A TIMESTAMPTZ as a UTC wall-clock TIMESTAMP."""
    return f"({ts} AT TIME ZONE 'UTC')"


def month_index(d: str) -> str:
    return f"(year({d}) * 12 + month({d}) - 1)"
