"""Vector search, web archives and curve shards against brute-force versions and round trips."""

import hashlib
import itertools
import random
from base64 import b32encode

import numpy as np

from creditlens.llm import curve_shards, jobs, topk_search, warc_archive


def test_top_k_equals_scoring_everything(spark):
    rng = random.Random(1)
    vectors = [(i, [rng.choice([-1.0, 0.0, 0.5, 1.0]) for _ in range(4)]) for i in range(300)]  # many ties
    odd = [(300, None), (301, [0.1, None, 0.2, 0.3]), (302, [float("nan")] * 4), (303, [float("inf")] * 4)]
    rows = topk_search.integer_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"), "vec_id", "embedding")
    found = topk_search.top_k(rows.where("id % 50 = 0"), rows, 5).collect()
    whole = {i: np.floor(256 * np.array(x)).astype(int) for i, x in vectors}
    expected = []
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ x), i) for i, x in whole.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(tuple(x) for x in found) == expected
    assert topk_search.top_k(rows.limit(0), rows, 5).count() == 0
    again = topk_search.top_k(rows.where("id = 50").unionAll(rows.where("id = 50")), rows, 5).collect()
    assert sorted(tuple(x) for x in again) == [x for x in expected if x[0] == 50]


def test_archives_round_trip_with_revisits(spark, scratch_dir):
    pages = [(i, f"http://host/{i} ü", f"<p>{i % 40}</p>" * 50) for i in range(200)] + [(200, None, None), (201, "u", ""), (None, "v", "x")]
    table = spark.createDataFrame([(*x, "d") for x in pages], "page_id long, url string, html string, digest string")
    warc_archive.write_archives(table, f"{scratch_dir}/warc", "2024-01-01T00:00:00Z")
    found = {x.page_id: x for x in warc_archive.read_archives(spark, f"{scratch_dir}/warc").collect()}
    largest = {}
    for i, _, html in pages[:-1]:
        largest[html or ""] = i
    for i, _, html in pages[:-1]:
        data, last = (html or "").encode(), largest[html or ""]
        row = found.pop(i)
        assert (row.payload_bytes, row.payload_digest) == (len(data), b32encode(hashlib.sha1(data).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if i == last else ("revisit", last))
        assert row.payload == (data if i == last else None)
    assert [x.payload for x in found.values()] == [b"x"]


def test_curve_visits_neighbours():
    points = np.array(list(itertools.product(range(8), repeat=3))).T
    order = np.argsort(curve_shards.hilbert_index(list(points), 3))
    assert (np.abs(np.diff(points[:, order], axis=1)).sum(0) == 1).all()


def test_shards_are_even_and_narrow(spark, scratch_dir):
    rng = random.Random(2)
    rows = [(i, rng.choice("abcd"), None if i % 50 == 0 else rng.randrange(1000), "s") for i in range(1000)] + [(5000, "a", 1, "s")] * 300
    df = spark.createDataFrame(rows, "doc_id long, lang string, size int, shard string")
    shards = {}
    sharded = curve_shards.shard_by_curve(df, ["lang", "size"], 16)
    for x in sharded.collect():
        shards.setdefault(x.shard, []).append(x)
    assert sorted(shards) == list(range(16)) and {len(x) for x in shards.values()} <= {81, 82}
    assert all(sorted(y.slot for y in x) == list(range(len(x))) for x in shards.values())
    assert np.mean([len({y.lang for y in x}) for x in shards.values()]) < 3
    curve_shards.write_shards(sharded, f"{scratch_dir}/shards")
    assert spark.read.parquet(f"{scratch_dir}/shards").count() == 1300
    assert curve_shards.shard_by_curve(df.limit(0), ["lang", "size"], 16).count() == 0


def test_texts_with_equal_beginnings_are_told_apart(spark):
    rng = random.Random(4)
    rows = [(f"https://host{rng.randrange(40):02d}/ü", rng.randrange(1000)) for _ in range(2000)] + [(None, 1)]
    sharded = curve_shards.shard_by_curve(spark.createDataFrame(rows, "url string, size int"), ["url", "size"], 16).collect()
    assert len(sharded) == 2001
    assert np.mean([len({x.url for x in sharded if x.shard == i}) for i in range(16)]) < 20


def test_text_cuts_are_quantiles(spark):
    texts = ["source-a"] * 60 + ["source-b"] * 20 + ["source-c"] * 19 + ["source-d"]
    df = spark.createDataFrame([(x,) for x in [*texts, None]], "name string")
    assert curve_shards._text_cuts(df, "name", 4) == [b"source-a", b"source-b"]
    assert curve_shards._text_cuts(df.where("name is null"), "name", 4) == []


def test_shard_job_reads_back_the_files_it_wrote(spark, scratch_dir):
    rows = [(i, "en", f"s{i % 7}", i, None if i == 5 else f"text {i}") for i in range(100)]
    spark.createDataFrame(rows, "doc_id long, lang string, source string, n_chars long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = jobs.metadata_shards(spark, scratch_dir)
    assert all("/shard=" in x for x in found.inputFiles())
    assert sorted(x.doc_id for x in found.collect()) == list(range(100)) and len({(x.shard, x.slot) for x in found.collect()}) == 100
