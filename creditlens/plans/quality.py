"""Data-quality jobs over the raw loan export: repeats, conflicting ids, column
profiles, text audits and quarantine.

Exact-repeat detection groups on every column: partial aggregation on each task folds
the copies of a row before the shuffle, so a row repeated millions of times moves as a
handful of subtotals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions import exact, parsing, rules
from creditlens.functions.records import fingerprint
from creditlens.plans import sqltext as sq


def book_dedup(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row (all columns compared, nulls equal) with its ``copies``."""
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_loan_ids(raw: DataFrame) -> DataFrame:
    """Loan ids on two or more raw rows, telling exact repeats from conflicting records.

    Rows are compared by their fingerprints, so that the shuffle moves a few bytes for each and not all columns.
    """
    distinct_rows = book_dedup(raw.where(F.col("id").isNotNull()).select("id", fingerprint(raw).alias("record")))
    g = distinct_rows.groupBy("id").agg(
        F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return g.where(F.col("row_count") >= 2).select(
        "id", "row_count", "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting")
    )


def _profile_one(raw: DataFrame, name: str, is_text: bool) -> DataFrame:
    c = F.col(name)
    values = raw.groupBy(c.alias("v")).agg(F.count(F.lit(1)).alias("cnt"))
    blank = F.when(F.trim(F.col("v")) == "", F.col("cnt")) if is_text else F.lit(0)
    return values.agg(
        F.lit(name).alias("column_name"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("cnt"))), F.lit(0)).cast("long").alias("null_count"),
        F.coalesce(F.sum(blank), F.lit(0)).cast("long").alias("blank_count"),
        F.count("v").alias("distinct_count"),
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Nulls, blank text and exact distinct values of every raw column.

    Each column is profiled by its own branch, which reads that one column from the
    columnar scan, so the work is one pass over each column rather than a 25-fold
    expansion of every row.
    """
    parts = [
        _profile_one(raw, f.name, isinstance(f.dataType, T.StringType)) for f in raw.schema.fields
    ]
    return reduce(DataFrame.unionByName, parts)


def issue_date_audit(raw: DataFrame) -> DataFrame:
    """Every distinct raw issue-date text with its count and how cleaning parses it."""
    g = raw.groupBy("issue_d").agg(F.count(F.lit(1)).alias("row_count"))
    g = g.select(
        "issue_d",
        "row_count",
        parsing.vintage_year("issue_d").alias("vintage_year"),
        parsing.issue_month("issue_d").alias("issue_month"),
    )
    state = (
        F.when(F.col("vintage_year").isNotNull() & F.col("issue_month").isNotNull(), "ok")
        .when(F.col("vintage_year").isNotNull(), "year_only")
        .otherwise("unparsed")
    )
    return g.withColumn("parse_state", state).orderBy(F.desc("row_count"), F.asc_nulls_first("issue_d"))


def rate_text_audit(raw: DataFrame) -> DataFrame:
    """Every distinct raw interest-rate and DTI text with its count and parsed value."""

    def one(name: str, parsed) -> DataFrame:
        g = raw.groupBy(F.col(name).alias("raw_value")).agg(F.count(F.lit(1)).alias("row_count"))
        return g.select(
            F.lit(name).alias("column_name"),
            "raw_value",
            "row_count",
            parsed("raw_value").cast("decimal(10,4)").alias("parsed_value"),
        )

    out = one("int_rate", parsing.int_rate_clean).unionByName(one("dti", parsing.dti_clean))
    return out.orderBy("column_name", F.desc("row_count"), F.asc_nulls_first("raw_value"))


def status_vocabulary(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Every loan status text in the book or the feed, with counts and its classification.

    The two sides are counted separately and combined by a union and one more
    aggregation, which keeps the null status as its own row without a null-safe join.
    """
    book = raw.groupBy("loan_status").agg(F.count(F.lit(1)).alias("book_rows"))
    events = feed.select("event_id", "loan_status").dropDuplicates(["event_id"])
    fed = events.groupBy("loan_status").agg(F.count(F.lit(1)).alias("feed_events"))
    both = book.withColumn("feed_events", F.lit(0).cast("long")).unionByName(
        fed.withColumn("book_rows", F.lit(0).cast("long"))
    )
    g = both.groupBy("loan_status").agg(
        F.sum("book_rows").cast("long").alias("book_rows"), F.sum("feed_events").cast("long").alias("feed_events")
    )
    return g.select(
        "loan_status",
        "book_rows",
        "feed_events",
        rules.is_charge_off().alias("is_charge_off"),
        rules.npa_bucket().alias("npa_bucket"),
    ).orderBy(F.desc("book_rows"), F.asc_nulls_first("loan_status"))


def _blank(c) -> F.Column:
    return c.isNull() | (F.trim(c) == "")


def reasons_array(checks) -> F.Column:
    """Array of the reason names whose condition holds, in the listed order."""
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(arr, lambda x: x.isNotNull())


def loan_quarantine(raw: DataFrame, grades=rules.GRADES) -> DataFrame:
    """Raw rows failing a validity check, with the reasons, in check order.

    Only rows missing an id are absent from the clean view; the other flagged rows stay
    there with null parsed values.
    """
    rate, dti, month = parsing.int_rate_clean("int_rate"), parsing.dti_clean("dti"), parsing.issue_month("issue_d")
    checks = [
        ("missing_id", F.col("id").isNull()),
        ("bad_int_rate", ~_blank(F.col("int_rate")) & rate.isNull()),
        ("bad_dti", ~_blank(F.col("dti")) & dti.isNull()),
        ("bad_issue_d", ~_blank(F.col("issue_d")) & month.isNull()),
        ("bad_grade", ~F.coalesce(F.col("grade").isin(*grades), F.lit(False))),
    ]
    out = raw.select("id", "int_rate", "dti", "issue_d", "grade", "loaded_at", reasons_array(checks).alias("reasons"))
    return out.where(F.size("reasons") > 0)


def book_load_batches(raw: DataFrame, late_months: int = 3) -> DataFrame:
    """Rows loaded per UTC month, with late arrivals relative to their issue month."""
    load_month = parsing.utc_month_start("loaded_at")
    issue = parsing.issue_month("issue_d")
    lag = parsing.month_index(load_month) - parsing.month_index(issue)
    rows = raw.select(load_month.alias("m"), issue.alias("im"), lag.alias("lag"))
    g = rows.groupBy("m").agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count(F.when(F.col("im").isNotNull() & (F.col("lag") >= late_months), 1)).alias("late_rows"),
        F.count(F.when(F.col("im").isNull(), 1)).alias("unparsed_rows"),
    )
    return g.select(parsing.month_key("m").alias("load_month"), "rows_loaded", "late_rows", "unparsed_rows").orderBy(
        "load_month"
    )


def borrower_exposure(parsed: DataFrame) -> DataFrame:
    """Exposure and outcomes per borrower holding more than one loan record."""
    pop = parsed.where(F.col("member_id").isNotNull())
    g = pop.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("loan_records"),
        F.count_distinct("id").alias("distinct_loans"),
        F.sum("funded_amnt").cast("decimal(38,2)").alias("total_funded_amnt"),
        F.sum(rules.charge_off_flag()).cast("long").alias("charged_off_records"),
    )
    return g.where(F.col("loan_records") >= 2).withColumn("any_charge_off", F.col("charged_off_records") > 0)


def repeat_borrower_risk(parsed: DataFrame) -> DataFrame:
    """Charge-off rate of single-loan borrowers against repeat borrowers.

    A borrower is 'repeat' with two or more distinct loan ids.  Per-borrower subtotals
    are rolled up by type, so no join back to the loan rows is needed.
    """
    pop = parsed.where(F.col("member_id").isNotNull())
    per = pop.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(rules.charge_off_flag()).cast("long").alias("k"),
        F.count_distinct("id").alias("ids"),
    )
    per = per.withColumn("borrower_type", F.when(F.col("ids") >= 2, "repeat").otherwise("single"))
    g = per.groupBy("borrower_type").agg(
        F.count(F.lit(1)).alias("borrowers"), F.sum("n").cast("long").alias("n"), F.sum("k").cast("long").alias("k")
    )
    return g.select(
        "borrower_type",
        "borrowers",
        F.col("n").alias("loans"),
        F.col("k").alias("charged_off_count"),
        exact.pct("k", "n").alias("charge_off_rate_pct"),
    ).orderBy("borrower_type")


# ---------------------------------------------------------------- reference SQL (DuckDB)

BOOK_DEDUP_SQL = "SELECT *, count(*) AS copies FROM loan_book GROUP BY ALL"

DUPLICATE_LOAN_IDS_SQL = """
WITH d AS (SELECT *, count(*) AS c FROM loan_book WHERE id IS NOT NULL GROUP BY ALL)
SELECT id, sum(c)::BIGINT AS row_count, count(*) AS distinct_rows, count(*) > 1 AS conflicting
FROM d GROUP BY id HAVING sum(c) >= 2"""

_PROFILE_COLUMNS = (
    ("id", True), ("member_id", False), ("loan_amnt", False), ("funded_amnt", False), ("term", True),
    ("int_rate", True), ("installment", False), ("grade", True), ("sub_grade", True), ("emp_title", True),
    ("emp_length", True), ("home_ownership", True), ("annual_inc", False), ("loan_status", True),
    ("purpose", True), ("issue_d", True), ("addr_state", True), ("dti", True), ("fico_range_low", False),
    ("fico_range_high", False), ("total_pymnt", False), ("recoveries", False), ("last_pymnt_d", True),
    ("loan_desc", True), ("loaded_at", False),
)

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, "
    + (f"count(CASE WHEN trim({c}, ' ') = '' THEN 1 END)" if text else "CAST(0 AS BIGINT)")
    + f" AS blank_count, count(DISTINCT {c}) AS distinct_count FROM loan_book"
    for c, text in _PROFILE_COLUMNS
)

ISSUE_DATE_AUDIT_SQL = f"""
WITH g AS (SELECT issue_d, count(*) AS row_count FROM loan_book GROUP BY issue_d)
, p AS (SELECT *, {sq.year_of()} AS vintage_year, {sq.month_of()} AS issue_month FROM g)
SELECT issue_d, row_count, vintage_year, issue_month,
       CASE WHEN vintage_year IS NOT NULL AND issue_month IS NOT NULL THEN 'ok'
            WHEN vintage_year IS NOT NULL THEN 'year_only' ELSE 'unparsed' END AS parse_state
FROM p"""

RATE_TEXT_AUDIT_SQL = """
SELECT 'int_rate' AS column_name, int_rate AS raw_value, count(*) AS row_count,
       CAST(TRY_CAST(trim(replace(int_rate, '%', ''), ' ') AS DECIMAL(8,4)) AS DECIMAL(10,4)) AS parsed_value
FROM loan_book GROUP BY int_rate
UNION ALL
SELECT 'dti', dti, count(*), TRY_CAST(trim(replace(dti, '%', ''), ' ') AS DECIMAL(10,4))
FROM loan_book GROUP BY dti"""

STATUS_VOCABULARY_SQL = f"""
WITH b AS (SELECT loan_status, count(*) AS c FROM loan_book GROUP BY loan_status)
, f AS (SELECT loan_status, count(DISTINCT event_id) AS c FROM loan_status_feed GROUP BY loan_status)
, s AS (SELECT loan_status FROM b UNION SELECT loan_status FROM f)
SELECT s.loan_status, coalesce(b.c, 0)::BIGINT AS book_rows, coalesce(f.c, 0)::BIGINT AS feed_events,
       coalesce(s.loan_status IN ('Charged Off', 'Default'), false) AS is_charge_off,
       {sq.NPA.replace('loan_status', 's.loan_status')} AS npa_bucket
FROM s LEFT JOIN b ON b.loan_status IS NOT DISTINCT FROM s.loan_status
       LEFT JOIN f ON f.loan_status IS NOT DISTINCT FROM s.loan_status"""

LOAN_QUARANTINE_SQL = f"""
WITH p AS ({sq.parsed('loan_book', '')})
, r AS (
  SELECT id, int_rate, dti, issue_d, grade, loaded_at,
         list_filter([
           CASE WHEN id IS NULL THEN 'missing_id' END,
           CASE WHEN coalesce(trim(int_rate, ' '), '') <> '' AND int_rate_clean IS NULL THEN 'bad_int_rate' END,
           CASE WHEN coalesce(trim(dti, ' '), '') <> '' AND dti_clean IS NULL THEN 'bad_dti' END,
           CASE WHEN coalesce(trim(issue_d, ' '), '') <> '' AND issue_month IS NULL THEN 'bad_issue_d' END,
           CASE WHEN grade IS NULL OR grade NOT IN {sq.GRADES} THEN 'bad_grade' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM p
)
SELECT * FROM r WHERE len(reasons) > 0"""

BOOK_LOAD_BATCHES_SQL = f"""
WITH p AS ({sq.parsed('loan_book', '')})
, m AS (SELECT date_trunc('month', {sq.utc('loaded_at')})::DATE AS lm, issue_month FROM p)
SELECT strftime(lm, '%Y-%m') AS load_month, count(*) AS rows_loaded,
       count(CASE WHEN issue_month IS NOT NULL
                   AND {sq.month_index('lm')} - {sq.month_index('issue_month')} >= 3 THEN 1 END) AS late_rows,
       count(CASE WHEN issue_month IS NULL THEN 1 END) AS unparsed_rows
FROM m GROUP BY lm"""

BORROWER_EXPOSURE_SQL = f"""
SELECT member_id, count(*) AS loan_records, count(DISTINCT id) AS distinct_loans,
       CAST(sum(funded_amnt) AS DECIMAL(38,2)) AS total_funded_amnt,
       sum({sq.CO})::BIGINT AS charged_off_records, sum({sq.CO}) > 0 AS any_charge_off
FROM loan_book WHERE id IS NOT NULL AND member_id IS NOT NULL
GROUP BY member_id HAVING count(*) >= 2"""

REPEAT_BORROWER_RISK_SQL = f"""
WITH m AS (SELECT member_id, count(*) AS n, sum({sq.CO}) AS k, count(DISTINCT id) AS ids
           FROM loan_book WHERE id IS NOT NULL AND member_id IS NOT NULL GROUP BY member_id)
, t AS (SELECT CASE WHEN ids >= 2 THEN 'repeat' ELSE 'single' END AS borrower_type, count(*) AS borrowers,
               sum(n) AS n, sum(k) AS k FROM m GROUP BY 1)
SELECT borrower_type, borrowers, n::BIGINT AS loans, k::BIGINT AS charged_off_count,
       {sq.pct('k', 'n')} AS charge_off_rate_pct
FROM t"""
