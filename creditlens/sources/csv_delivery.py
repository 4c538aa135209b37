"""The lender's raw CSV delivery files, parsed as a distributed job.

Files come in as text lines ``(file_name, line_no, line)``, either from a line table or
read from a folder.  A quoted field may hold line breaks, so one record can span
several lines; a record ends after a line at which the running count of quote
characters in its file is even.  That running count is a prefix sum, computed in two
levels so that no file - however large - is sorted in one task:

1. per block of ``BLOCK_LINES`` lines, the block's quote total (an aggregate);
2. per file, the blocks' running totals (a window over a few rows per file);
3. per block, the lines' running totals plus their block's offset (a window over at
   most ``BLOCK_LINES`` rows).

Record numbers are the running count of record ends, computed the same way.  Lines are
then grouped per record (a record is a few lines), parsed with Spark's ``from_csv`` and
bound to the columns of their own file's header by name.  Files may order their
columns differently and add extra ones; a file lacking one of the twelve required
columns, or holding a quote that is never closed, stops the load with an error naming it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.sources import store
from creditlens.sources.tables import RAW_LOAN_TYPES, REQUIRED_LOAN_COLUMNS

BLOCK_LINES = 1 << 16
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
INGEST_COLUMNS = ("file_name",) + REQUIRED_LOAN_COLUMNS


def _quotes(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def assemble_records(lines: DataFrame) -> DataFrame:
    """Group text lines into CSV records: ``(file_name, record_no, text)``.

    Record 0 of each file is its header.  Lines that are empty on their own are not
    records.

    Within a block, the running quote count and the running count of record ends are
    computed for both possible quote states at the block's start; the per-block table
    then picks the true state from the blocks before it.  The line data is shuffled
    once and joined with the small block table once.
    """
    w = Window.partitionBy("file_name", "_blk").orderBy("line_no")
    df = lines.select(
        "file_name", "line_no", "line", F.floor((F.col("line_no") - 1) / BLOCK_LINES).alias("_blk")
    ).withColumn("_q", _quotes(F.col("line")).cast("long"))
    df = df.withColumn("_lc", F.sum("_q").over(w))
    df = df.withColumn("_e0", (F.col("_lc") % 2 == 0).cast("long")).withColumn(
        "_e1", (F.col("_lc") % 2 == 1).cast("long")
    )
    df = df.withColumn("_le0", F.sum("_e0").over(w)).withColumn("_le1", F.sum("_e1").over(w))
    blocks = df.groupBy("file_name", "_blk").agg(
        F.sum("_q").alias("_qt"), F.sum("_e0").alias("_t0"), F.sum("_e1").alias("_t1")
    )
    pw = Window.partitionBy("file_name").orderBy("_blk")
    blocks = blocks.withColumn("_odd", ((F.sum("_qt").over(pw) - F.col("_qt")) % 2) == 1)
    blocks = blocks.withColumn("_chosen", F.when(F.col("_odd"), F.col("_t1")).otherwise(F.col("_t0")))
    blocks = blocks.select(
        "file_name", "_blk", "_odd", (F.sum("_chosen").over(pw) - F.col("_chosen")).alias("_off")
    )
    df = df.join(blocks, ["file_name", "_blk"])
    end = F.when(F.col("_odd"), F.col("_e1")).otherwise(F.col("_e0"))
    ends = F.col("_off") + F.when(F.col("_odd"), F.col("_le1")).otherwise(F.col("_le0"))
    df = df.select("file_name", "line_no", "line", (ends - end).alias("record_no"))
    records = df.groupBy("file_name", "record_no").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines")
    )
    text = F.array_join(F.transform("_lines", lambda s: s.getField("line")), "\n")
    return records.select("file_name", "record_no", text.alias("text")).where(
        (F.col("record_no") == 0) | (F.col("text") != "")
    )


def _width(records: DataFrame) -> int:
    """Widest header in fields (an upper bound: header names hold no separators)."""
    row = records.where(F.col("record_no") == 0).agg(F.max(F.size(F.split("text", ",")))).first()
    return int(row[0] or 0) or len(REQUIRED_LOAN_COLUMNS)


def _fields(text: Column, width: int) -> Column:
    schema = ", ".join(f"_c{i} string" for i in range(width))
    parsed = F.from_csv(text, schema, CSV_OPTIONS)
    return F.array(*[parsed.getField(f"_c{i}") for i in range(width)])


def check_headers(headers: DataFrame, required=REQUIRED_LOAN_COLUMNS) -> None:
    """Raise naming every required column some file lacks (and up to 20 such files)."""
    missing = F.filter(F.array(*[F.lit(c) for c in required]), lambda c: ~F.array_contains("names", c))
    bad = headers.select("file_name", missing.alias("missing")).where(F.size("missing") > 0)
    # At most one value per required column reaches the driver, whatever the number of files.
    cols = sorted(r[0] for r in bad.select(F.explode("missing")).distinct().collect())
    if cols:
        files = ", ".join(r["file_name"] for r in bad.orderBy("file_name").limit(20).collect())
        raise ValueError(f"delivery file(s) {files} lack required column(s): {', '.join(cols)}")


def typed_value(name: str, raw: Column) -> Column:
    """Type one text field: text columns as they are, numbers with a null for non-numbers."""
    kind = RAW_LOAN_TYPES[name]
    if kind == "string":
        return raw
    if kind == "int":
        return raw.try_cast("decimal(38,10)").try_cast("int")
    return raw.try_cast(kind)


def check_quotes(lines: DataFrame) -> None:
    """Raise naming (up to 20) files in which a quoted field is never closed.

    Such a field would take in the rest of its file as one record. Only a count per file is needed,
    so no lines are gathered to find out.
    """
    odd = lines.groupBy("file_name").agg(F.sum(_quotes(F.col("line"))).alias("_q")).where("_q % 2 = 1")
    files = [r["file_name"] for r in odd.orderBy("file_name").limit(20).collect()]
    if files:
        raise ValueError(f"delivery file(s) {', '.join(files)} hold a quoted field that is never closed")


def read_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Headers (file_name, names) and all other records (file_name, names, fields) of delivery-file lines.

    The assembled records feed several actions (header width, header check, the rows), so
    they are checkpointed once rather than assembled each time.
    """
    check_quotes(lines)
    records = store.checkpointed(assemble_records(lines))
    parsed = records.withColumn("fields", _fields(F.col("text"), _width(records)))
    headers = store.measured(parsed.where(F.col("record_no") == 0).select("file_name", F.transform("fields", lambda x: F.trim(x)).alias("names")))
    check_headers(headers)
    return headers, parsed.where(F.col("record_no") > 0).select("file_name", "fields").join(headers, "file_name")


def loan_columns() -> list[Column]:
    """The typed loan columns of records from :func:`read_records`, each found by its name in the file's header."""
    cols = []
    for name in REQUIRED_LOAN_COLUMNS:
        pos = F.array_position("names", F.lit(name)).cast("int")
        cols.append(typed_value(name, F.when(pos > 0, F.element_at("fields", pos))).alias(name))
    return cols


def parse_delivery_lines(lines: DataFrame) -> DataFrame:
    """Typed loan rows from delivery-file lines, bound to each file's header by name.

    Every record but the header gives one row, footer lines included (they fill only
    the first column); nothing is deduplicated.  ``file_name`` is kept.
    """
    _, records = read_records(lines)
    return records.select("file_name", *loan_columns())


def number_lines(raw: DataFrame) -> DataFrame:
    """Line numbers for text lines tagged with their file and split start.

    ``raw`` has ``file_name``, ``_start`` (the split's byte offset) and ``line``, in scan
    order.  Lines keep their order within each split; a split's first line number
    comes from the line counts of the splits before it.
    """
    raw = raw.withColumn("_id", F.monotonically_increasing_id())
    splits = raw.groupBy("file_name", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    per_file = Window.partitionBy("file_name").orderBy("_start")
    splits = splits.withColumn("_before", F.sum("_n").over(per_file) - F.col("_n"))
    joined = raw.join(splits.select("file_name", "_start", "_first", "_before"), ["file_name", "_start"])
    line_no = F.col("_before") + (F.col("_id") - F.col("_first")) + 1
    return joined.select("file_name", line_no.alias("line_no"), "line")


def tagged_lines(text_df: DataFrame) -> DataFrame:
    """File name, split start and line of a text scan (batch or streaming)."""
    return text_df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("value").alias("line"),
    )


def read_delivery_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files of a folder as ``(file_name, line_no, line)`` without a per-file loop."""
    return number_lines(tagged_lines(spark.read.text(path)))
