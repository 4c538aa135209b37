"""Restart, overwrite and merge behaviour of the writing jobs."""

import glob
import os

from pyspark.sql import functions as F

from creditlens import jobs
from creditlens.plans import reports, runs
from creditlens.plans.clean import clean_loans
from creditlens.sources import partitions, store, tables
from creditlens.sources.partitions import KeyedTable
from creditlens.sources.tables import RAW_LOAN_TYPES


def _book(spark, data_dir, sf="sf0.01"):
    return tables.loan_book(spark, f"{data_dir}/{sf}")


def _rows(df):
    return sorted((tuple((v is None, str(v)) for v in r) for r in df.collect()))


def test_report_run_skips_complete_and_replaces_partial(spark, data_dir, scratch_dir):
    raw = _book(spark, data_dir)
    root = os.path.join(scratch_dir, "run")
    first = {r.report: r.row_count for r in runs.portfolio_reports_run(raw, root).collect()}
    grade_files = sorted(glob.glob(f"{root}/grade_benchmark/*.parquet"))
    # Simulate a stop while monthly_trend was being written: files present, no commit marker.
    os.remove(f"{root}/monthly_trend/_SUCCESS")
    second = {r.report: r.row_count for r in runs.portfolio_reports_run(raw, root).collect()}
    assert first == second
    assert sorted(glob.glob(f"{root}/grade_benchmark/*.parquet")) == grade_files
    assert store.is_complete(spark, f"{root}/monthly_trend")
    trend = spark.read.parquet(f"{root}/monthly_trend")
    assert _rows(trend) == _rows(reports.monthly_trend(clean_loans(raw)))


def test_clean_table_store_overwrites_and_prunes(spark, data_dir, scratch_dir):
    raw = _book(spark, data_dir, "odd")
    path = os.path.join(scratch_dir, "clean")
    runs.clean_table_store(raw, path)
    stored = runs.clean_table_store(raw, path)
    assert stored.count() == clean_loans(raw).count()
    assert stored.columns == clean_loans(raw).columns
    year = stored.where(F.col("vintage_year") == 2015)
    assert year.count() == clean_loans(raw).where(F.col("vintage_year") == 2015).count()
    plan = year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "vintage_year" in plan
    nulls = stored.where(F.col("vintage_year").isNull()).count()
    assert nulls == clean_loans(raw).where(F.col("vintage_year").isNull()).count()


def test_csv_export_format(spark, data_dir, scratch_dir):
    raw = _book(spark, data_dir)
    root = os.path.join(scratch_dir, "csv")
    runs.report_csv_export(raw, root).collect()
    counts = {r.report: r.row_count for r in runs.report_csv_export(raw, root).collect()}
    for name, _ in runs.REPORTS:
        files = glob.glob(f"{root}/{name}/*.csv")
        assert len(files) == 1
        with open(files[0], encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        report = dict(runs.REPORTS)[name](clean_loans(raw))
        assert lines[0] == ",".join(report.columns)
        assert len(lines) - 1 == counts[name] == report.count()
    with open(glob.glob(f"{root}/grade_benchmark/*.csv")[0], encoding="utf-8") as fh:
        first = fh.read().splitlines()[1].split(",")
    assert all(len(v.split(".")[1]) == 2 for v in first[3:7])


def test_incremental_trend_stepwise_equals_full(spark, data_dir, scratch_dir):
    raw = _book(spark, data_dir, "odd")
    job = runs.IncrementalMonthlyTrend(spark, os.path.join(scratch_dir, "trend"))
    first = job.apply(raw, max_batches=5)
    assert len(first) == 5
    again = runs.IncrementalMonthlyTrend(spark, os.path.join(scratch_dir, "trend"))
    rest = again.apply(raw)
    assert set(first).isdisjoint(rest) and again.apply(raw) == []
    assert again.report().collect() == reports.monthly_trend(clean_loans(raw)).collect()


def test_upsert_independent_of_batch_order_and_idempotent(spark, data_dir, scratch_dir):
    raw = _book(spark, data_dir, "odd")
    a, b = raw.randomSplit([0.5, 0.5], seed=3)
    one = runs.LoanBookUpsert(spark, os.path.join(scratch_dir, "u1"))
    one.merge(a)
    one.merge(b)
    one.merge(b)
    two = runs.LoanBookUpsert(spark, os.path.join(scratch_dir, "u2"))
    two.merge(raw)
    three = runs.LoanBookUpsert(spark, os.path.join(scratch_dir, "u3"))
    three.merge(b)
    three.merge(a)
    assert _rows(one.table()) == _rows(two.table()) == _rows(three.table())
    assert one.table().count() == raw.where(F.col("id").isNotNull()).select("id").distinct().count()


def test_upsert_rewrites_only_the_partitions_a_batch_touches(spark, data_dir, scratch_dir):
    raw = _book(spark, data_dir, "odd")
    table = runs.LoanBookUpsert(spark, os.path.join(scratch_dir, "ub"), parts=16)
    table.merge(raw)

    def files():
        return {x for part in ("current/table", "seen") for x in glob.glob(f"{scratch_dir}/ub/{part}/key_part=*/*.parquet")}

    before = files()
    one_id = raw.where(F.col("id").isNotNull()).select("id").orderBy("id").first()["id"]
    later = F.col("loaded_at") + F.expr("INTERVAL 1 DAY")
    small = raw.where(F.col("id") == one_id).limit(1).withColumn("loaded_at", later)
    table.merge(small)
    changed = {os.path.dirname(x) for x in before ^ files()}
    assert len(changed) == 2 and len({os.path.basename(x) for x in changed}) == 1
    whole = runs.LoanBookUpsert(spark, os.path.join(scratch_dir, "uw"))
    whole.merge(raw.unionByName(small))
    assert _rows(table.table()) == _rows(whole.table())


def test_a_merge_stopped_while_replacing_partitions_is_finished_by_the_next(spark, scratch_dir):
    def latest(rows):
        return rows.groupBy("id").agg(F.max("v").alias("v"))

    def table():
        return KeyedTable(spark, f"{scratch_dir}/keyed", "id long, v long", "id", parts=4)

    table().merge(spark.range(100).selectExpr("id", "id as v"), latest)
    lost = glob.glob(f"{scratch_dir}/keyed/table/key_part=*")[0]
    os.rename(lost, f"{scratch_dir}/lost")  # as if the old partition were gone and the new one not there yet
    assert table().read().count() < 100
    table().merge(spark.range(1).selectExpr("id", "500L as v"), latest)
    assert sorted(map(tuple, table().read().collect())) == [(0, 500), *((i, i) for i in range(1, 100))]


def test_a_merge_deals_rows_to_their_partitions_once(spark, scratch_dir):
    def latest(rows):
        return rows.groupBy("id").agg(F.max("v").alias("v"))

    table = KeyedTable(spark, f"{scratch_dir}/keyed", "id long, v long", "id")
    for v in (1, 2):
        table.merge(spark.range(1000).selectExpr("id", f"{v}L as v"), latest)
    merged, kept = ([os.path.dirname(os.path.relpath(x, f"{scratch_dir}/keyed/{part}")) for x in glob.glob(f"{scratch_dir}/keyed/{part}/*/*.parquet")]
                    for part in ("merged", "table"))
    assert sorted(merged) == sorted(kept) == sorted(f"key_part={n}" for n in range(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    assert sorted(map(tuple, table.read().collect())) == [(i, 2) for i in range(1000)]


def test_tables_dealt_by_xxhash64_keep_one_row_per_key(spark, scratch_dir):
    rows = spark.range(100).selectExpr("id", "1L as v", "cast(pmod(xxhash64(id), 4) as int) as key_part")
    rows.write.partitionBy("key_part").parquet(f"{scratch_dir}/keyed/table")
    store.write_text(spark, f"{scratch_dir}/keyed/parts", "4")
    table = KeyedTable(spark, f"{scratch_dir}/keyed", "id long, v long", "id")
    table.merge(spark.range(100).selectExpr("id", "2L as v"), lambda rows: rows.groupBy("id").agg(F.max("v").alias("v")))
    assert sorted(map(tuple, table.read().collect())) == [(i, 2) for i in range(100)]


def test_merging_many_load_years_rewrites_at_most_two_rows_for_each_record(spark, scratch_dir, monkeypatch):
    # Made-up loans: ten in each of 24 load years.
    loans = spark.range(240).selectExpr(
        "cast(id as string) as id", "make_timestamp(2000 + cast(id div 10 as int), 1 + cast(id % 10 as int), 1, 0, 0, 0) as loaded_at")
    missing = [F.lit(None).cast(RAW_LOAN_TYPES[c]).alias(c) for c in RAW_LOAN_TYPES if c != "id"]
    loans.select("*", *missing).write.parquet(f"{scratch_dir}/loan_book.parquet")
    sizes = []
    monkeypatch.setattr(runs.LoanBookUpsert, "merge", lambda self, batch: sizes.append(batch.count()))
    jobs.loan_book_upsert(spark, scratch_dir)
    assert len(sizes) > 1 and sum(sizes) == 240
    assert sum(sum(sizes[:k]) for k in range(len(sizes))) <= 2 * 240


def _loans(spark, path, ids):
    """Made-up loans, one record per id, loaded in turn in 2016, 2017 and 2018."""
    loans = spark.createDataFrame(list(enumerate(ids)), "n int, id string")
    loans = loans.selectExpr("id", "make_timestamp(2016 + n % 3, 1 + n % 12, 1, 0, 0, 0) as loaded_at")
    missing = [F.lit(None).cast(RAW_LOAN_TYPES[c]).alias(c) for c in RAW_LOAN_TYPES if c != "id"]
    loans.select("*", *missing).write.parquet(path)


def test_a_merge_looks_for_its_partitions_once(spark, scratch_dir, monkeypatch):
    _loans(spark, f"{scratch_dir}/loans", ["a", "b", "c"])
    looked = []
    for module in (runs, partitions):
        monkeypatch.setattr(module, "named_partitions", lambda rows, name, find=partitions.named_partitions: looked.append(name) or find(rows, name))
    table = runs.LoanBookUpsert(spark, f"{scratch_dir}/upsert")
    table.merge(spark.read.parquet(f"{scratch_dir}/loans"))
    assert len(looked) == 1 and table.table().count() == 3


def test_upsert_of_repeated_empty_and_missing_ids(spark, scratch_dir):
    _loans(spark, f"{scratch_dir}/some/loan_book.parquet", ["a", None, "b", "a", "a", "", None, "", "b"])
    found = jobs.loan_book_upsert(spark, f"{scratch_dir}/some").select("id", F.year("loaded_at"), "versions")
    assert sorted(map(tuple, found.collect())) == [("", 2018, 2), ("a", 2017, 3), ("b", 2018, 2)]
    _loans(spark, f"{scratch_dir}/none/loan_book.parquet", [None, None, None])
    assert jobs.loan_book_upsert(spark, f"{scratch_dir}/none").collect() == []
    _loans(spark, f"{scratch_dir}/empty/loan_book.parquet", [])
    assert jobs.loan_book_upsert(spark, f"{scratch_dir}/empty").collect() == []
