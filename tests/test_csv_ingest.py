"""CSV delivery ingest: the distributed parser against Python's csv module."""

import csv
import io
import os
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from creditlens.plans import ingest
from creditlens.plans.ingest import FileLoad, csv_ingest
from creditlens.sources import csv_delivery, tables
from creditlens.sources.partitions import replace_partitions


def _num(text, places):
    if text is None:
        return None
    try:
        return Decimal(text).quantize(Decimal(1).scaleb(-places))
    except InvalidOperation:
        return None


def _fico(text):
    try:
        return int(Decimal(text)) if text is not None else None
    except InvalidOperation:
        return None


def _python_parse(lines_rows):
    """Brute force: rebuild each file's text and parse it with the csv module."""
    files = {}
    for name, no, line in lines_rows:
        files.setdefault(name, []).append((no, line))
    out = []
    for name, items in files.items():
        text = "\n".join(line for _, line in sorted(items))
        reader = csv.reader(io.StringIO(text, newline=""))
        header = next(reader)
        for rec in reader:
            if rec == []:
                continue
            vals = {h: (rec[i] if i < len(rec) and rec[i] != "" else None) for i, h in enumerate(header)}
            out.append((
                name, vals.get("id"), _num(vals.get("loan_amnt"), 2), _num(vals.get("funded_amnt"), 2),
                vals.get("grade"), vals.get("loan_status"), vals.get("int_rate"), vals.get("issue_d"),
                vals.get("addr_state"), vals.get("dti"), _fico(vals.get("fico_range_low")),
                _num(vals.get("total_pymnt"), 8), _num(vals.get("recoveries"), 8),
            ))
    return out


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_python_csv(spark, data_dir, sf):
    lines = tables.loan_files(spark, f"{data_dir}/{sf}")
    got = sorted((tuple(r) for r in csv_ingest(lines).collect()), key=_key)
    want = sorted(_python_parse(lines.collect()), key=_key)
    assert len(got) == len(want)
    assert got == want


def _lines(spark, name, texts):
    return spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(texts)],
                                 "file_name string, line_no long, line string")


# An invented delivery file: reordered columns, quoting, a two-line field, an empty line and a footer.
MADE_UP = [
    "grade,id,loan_amnt,funded_amnt,loan_status,int_rate,issue_d,addr_state,dti,fico_range_low,total_pymnt,recoveries,desc",
    'A,"7",1000,1000,Current,5%,Jan-2015,CA,10,675.0,10,0,"he said ""hi"", then',
    'left, twice"',
    "B,8,abc,1000,Current, 6%,Jan-2015,CA,10,700,10,0,",
    "",
    "Total amount funded in policy code 1: 123",
]


def test_quotes_line_breaks_and_footer(spark, monkeypatch):
    monkeypatch.setattr(csv_delivery, "BLOCK_LINES", 2)
    rows = {r.id: r for r in csv_ingest(_lines(spark, "f.csv", MADE_UP)).collect()}
    assert set(rows) == {"7", "8", None}
    assert rows["7"].fico_range_low == 675 and rows["7"].grade == "A"
    assert rows["8"].loan_amnt is None and rows["8"].int_rate == " 6%"
    footer = rows[None]
    assert footer.grade == "Total amount funded in policy code 1: 123" and footer.loan_amnt is None


def test_missing_required_column_is_named(spark):
    bad = _lines(spark, "bad.csv", ["id,grade,loan_amnt", "1,A,100"])
    with pytest.raises(ValueError, match="recoveries"):
        csv_ingest(bad).collect()


def test_files_on_disk_round_trip(spark, data_dir, scratch_dir):
    lines = tables.loan_files(spark, f"{data_dir}/sf0.01")
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    for name, items in by_file.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(line for _, line in sorted(items)) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        read = csv_delivery.read_delivery_lines(spark, folder)
        assert read.rdd.getNumPartitions() > 1
        got = sorted(tuple(r) for r in read.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == sorted(tuple(r) for r in lines.collect())


def test_file_by_file_load_resumes_without_repeats(spark, data_dir, scratch_dir):
    a = _lines(spark, "a.csv", MADE_UP)
    b = _lines(spark, "b.csv", MADE_UP[:4])
    both = a.unionByName(b)
    load = FileLoad(spark, os.path.join(scratch_dir, "table"))
    assert load.load(both, max_files=1) == 1
    # A run that stopped after writing the next files' rows but before logging them.
    replace_partitions(csv_ingest(b).withColumn("load", F.lit(2)), f"{load.root}/table", "load")
    assert load.load_log().collect() == [("a.csv", 3)] and load.table().count() == 3
    empty = _lines(spark, "c.csv", MADE_UP[:1])
    assert load.load(both.unionByName(empty)) == 2
    assert load.load(both) == 0
    assert [tuple(r) for r in load.load_log().collect()] == [("a.csv", 3), ("b.csv", 2), ("c.csv", 0)]
    full = sorted(map(tuple, csv_ingest(both).collect()), key=_key)
    assert sorted(map(tuple, load.table().collect()), key=_key) == full
    assert load.table().where(F.col("file_name") == "a.csv").count() == 3


def test_new_files_and_headers_are_joined_without_shuffling_the_lines(spark, scratch_dir, monkeypatch):
    lines = _lines(spark, "a.csv", MADE_UP).unionByName(_lines(spark, "b.csv", MADE_UP[:4]))
    lines.write.parquet(f"{scratch_dir}/lines")
    joins = []

    def ingest_noting_joins(new):
        found = csv_ingest(new)
        joins.extend(x._jdf.queryExecution().executedPlan().toString() for x in (new, found))
        return found

    monkeypatch.setattr(ingest, "csv_ingest", ingest_noting_joins)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")  # less than the lines or records may take, more than file names and headers do
    try:
        assert FileLoad(spark, f"{scratch_dir}/table").load(spark.read.parquet(f"{scratch_dir}/lines")) == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [x.count("BroadcastHashJoin") for x in joins] == [1, 1]
    assert not any("Exchange hashpartitioning" in x for x in joins)
