"""Streaming jobs over tables split into arriving files, with a restart part way."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from creditlens.plans import clean as clean_plan
from creditlens.plans import feed as feed_plan
from creditlens.plans import reports
from creditlens.plans.ingest import csv_ingest
from creditlens.sources import tables
from creditlens.streaming import book as sbook
from creditlens.streaming import feed as sfeed
from creditlens.streaming import files as sfiles


def _split(src: str, folder: str, rows_per_file: int) -> list[str]:
    """Cut a table into consecutive row ranges, one Parquet file each, in row order."""
    table = pq.read_table(src)
    os.makedirs(folder)
    paths = []
    for i, start in enumerate(range(0, table.num_rows, rows_per_file)):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(start, rows_per_file), path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
        paths.append(path)
    return paths


def _arrive(paths, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(landing, os.path.basename(p))
        if not os.path.exists(target):
            shutil.copy2(p, target)


def _rows(df):
    return sorted(tuple((v is None, str(v)) for v in r) for r in df.collect())


@pytest.fixture
def feed_files(data_dir, scratch_dir):
    return _split(tables.table_path(f"{data_dir}/odd", tables.STATUS_FEED), os.path.join(scratch_dir, "split"), 1500)


def _two_waves(run, paths, landing):
    _arrive(paths, landing, len(paths) // 2)
    run()
    _arrive(paths, landing, len(paths))
    return run()


def test_feed_dedup_stream_exactly_once(spark, data_dir, scratch_dir, feed_files):
    landing, root, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "events", "ckpt"))
    out = _two_waves(lambda: sfeed.stream_feed_dedup(spark, landing, root, ckpt), feed_files, landing)
    batch = feed_plan.feed_dedup(tables.status_feed(spark, f"{data_dir}/odd"))
    assert out.count() == batch.count() == out.select("event_id").distinct().count()
    assert _rows(out) == _rows(batch)
    # A stream that starts over hands out every event again.
    again = sfeed.stream_feed_dedup(spark, landing, root, f"{ckpt}-new", files_per_batch=2)
    assert _rows(again) == _rows(batch)


def test_status_upsert_and_daily_streams(spark, data_dir, scratch_dir, feed_files):
    landing = os.path.join(scratch_dir, "landing")
    feed = tables.status_feed(spark, f"{data_dir}/odd")
    up = _two_waves(
        lambda: sfeed.stream_status_upsert(spark, landing, os.path.join(scratch_dir, "up"),
                                           os.path.join(scratch_dir, "c1")),
        feed_files, landing,
    )
    status = feed_plan.status_as_of(feed, "9999-01-01T00:00:00+00:00")
    assert _rows(up) == _rows(status)
    late = sfeed.stream_late_arrivals(spark, landing, os.path.join(scratch_dir, "late"), os.path.join(scratch_dir, "c2"))
    assert sum(r.events for r in late.collect()) == feed.select("event_id").distinct().count()
    daily = sfeed.stream_daily_chargeoffs(spark, landing, os.path.join(scratch_dir, "co"),
                                          os.path.join(scratch_dir, "c3"))
    co = feed_plan.ev.charge_off_events(feed)
    assert sum(r.chargeoff_events for r in daily.collect()) == co.count()
    again = sfeed.stream_daily_chargeoffs(spark, landing, os.path.join(scratch_dir, "co"), os.path.join(scratch_dir, "c4"))
    assert again.collect() == daily.collect()


def test_book_streams(spark, data_dir, scratch_dir):
    src = tables.table_path(f"{data_dir}/odd", tables.LOAN_BOOK)
    paths = _split(src, os.path.join(scratch_dir, "split"), 2500)
    landing = os.path.join(scratch_dir, "landing")
    raw = tables.loan_book(spark, f"{data_dir}/odd")
    cleaned = _two_waves(
        lambda: sbook.stream_book_clean(spark, landing, os.path.join(scratch_dir, "clean"),
                                        os.path.join(scratch_dir, "c1")),
        paths, landing,
    )
    assert _rows(cleaned) == _rows(clean_plan.clean_loans(raw))
    bench = sbook.stream_grade_benchmark(spark, landing, os.path.join(scratch_dir, "gb"), os.path.join(scratch_dir, "c2"))
    assert bench.collect() == reports.grade_benchmark(clean_plan.clean_loans(raw)).collect()


@pytest.fixture
def deliveries(spark, data_dir):
    lines = tables.loan_files(spark, f"{data_dir}/odd").select("file_name", "line_no", "line")
    return [lines, lines.selectExpr("concat('next-', file_name) as file_name", "line_no", "line")]


def test_landed_lines_are_ingested_once_and_whole(spark, deliveries, scratch_dir):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # spreads each delivery over several files
    try:
        for n in (1, 2):
            sfiles.land_lines(deliveries[n - 1], f"{scratch_dir}/landing")
            for _ in range(2):
                out = sfiles.stream_line_ingest(spark, f"{scratch_dir}/landing", f"{scratch_dir}/table", f"{scratch_dir}/ckpt")
            landed = [os.listdir(f"{scratch_dir}/landing/{x}") for x in os.listdir(f"{scratch_dir}/landing") if x.startswith("landed-")]
            assert len(landed) == n and all(len([x for x in files if x.endswith(".parquet")]) > 2 for files in landed)
            assert _rows(out) == sorted(row for x in deliveries[:n] for row in _rows(csv_ingest(x)))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_text_files_are_ingested_like_their_lines(spark, deliveries, scratch_dir):
    os.makedirs(f"{scratch_dir}/landing")
    for lines in deliveries:
        rows = lines.orderBy("line_no").collect()
        with open(f"{scratch_dir}/landing/{rows[0].file_name}", "w", encoding="utf-8", newline="") as file:
            file.write("\n".join(x.line for x in rows) + "\n")
    out = sfiles.stream_file_ingest(spark, f"{scratch_dir}/landing", f"{scratch_dir}/table", f"{scratch_dir}/ckpt", files_per_batch=1)
    assert _rows(out) == sorted(row for x in deliveries for row in _rows(csv_ingest(x)))
