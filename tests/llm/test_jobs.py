"""Corpus jobs and pipeline stages: the columns they return, tables without rows, and documents with clashing column names."""

import random
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

import corpus_pipeline
from creditlens.llm import jobs, packing

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}
EMPTY = [
    jobs.token_counts, jobs.nearest_vectors, jobs.quality_grades, jobs.near_duplicate_groups, jobs.token_archive, jobs.page_archive,
    jobs.packed_sequences, jobs.metadata_shards, jobs.benchmark_overlap, jobs.item_search, jobs.page_texts, corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", EMPTY, ids=lambda x: x.__name__)
def test_empty_tables_give_no_rows(spark, empty_folder, job):
    assert job(spark, empty_folder).count() == 0


def _slow_best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        place = min((i for i, room in enumerate(rooms) if room >= length), key=rooms.__getitem__, default=None)
        if place is None:
            rooms.append(capacity - length)
        else:
            rooms[place] -= length
    return len(rooms)


@pytest.mark.parametrize("bounds", [[(900, 2100)], [(50, 600), (1500, 3000)], [(1100, 1700)], [(1, 4096)]])
def test_plans_need_no_more_sequences_than_best_fit(bounds):
    rng = random.Random(17)
    lengths = [rng.randrange(*rng.choice(bounds)) for _ in range(1500)]
    plan = packing.plan_sequences(Counter(lengths), 4096)
    held = Counter()
    for content, times in plan:
        assert sum(x * n for x, n in content.items()) <= 4096
        held.update({x: n * times for x, n in content.items()})
    assert held == Counter(lengths)
    fewest = _slow_best_fit(lengths, 4096)
    assert sum(n for _, n in packing.best_fit(Counter(lengths), 4096)) == fewest >= sum(n for _, n in plan)


WORDS = "the river runs slowly past old stone houses near quiet harbour walls while morning light falls over wet roofs".split()


@pytest.fixture(scope="module")
def small_folder(spark, tmp_path_factory):
    """Made-up documents: good prose, shouting, copies and benchmark text, with columns that the stages use names of."""
    folder, rng = str(tmp_path_factory.mktemp("small")), random.Random(18)
    prose = [" ".join(rng.choice(WORDS) for _ in range(60)) for _ in range(120)]
    item = " ".join(f"question{i}" for i in range(20))
    texts = [x if i % 3 else x.upper().replace(" ", "!!! ") for i, x in enumerate(prose)] + [prose[1]] * 3 + [f"{prose[2]} {item}"]
    rows = [(i, x, "en", "s", len(x), "kept", f"r{i}", i) for i, x in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMAS["documents"] + ", overlap string, rated string, position long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(7, item)], SCHEMAS["benchmark"]).write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, int(i % 3 > 0), int(i % 3 == 2 and i % 7 == 0)) for i in range(120)]
    spark.createDataFrame(labels, SCHEMAS["labels"]).write.parquet(f"{folder}/labels.parquet")
    return folder, rows


def test_stages_drop_whole_documents_and_keep_their_columns(spark, small_folder):
    folder, rows = small_folder
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.keep_good_documents(spark, docs, folder).collect()
    assert {tuple(x) for x in good} <= set(rows) and not any("!!!" in x.text for x in good) and len(good) > 40
    once = sorted(tuple(x) for x in corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect())
    assert once == [x for x in rows if not 120 <= x[0] < 123]
    clean = sorted(tuple(x) for x in corpus_pipeline.drop_benchmark_text(spark, docs, folder).collect())
    assert clean == rows[:-1]
    packed = packing.pack(docs.selectExpr("doc_id", "position", "n_chars as length", "'x' as offset"), 4096).collect()
    assert sorted((x.doc_id, x.position) for x in packed) == [(x[0], x[7]) for x in rows] and {type(x.offset) for x in packed} == {int}
    whole = corpus_pipeline.run(spark, folder)
    assert {x.doc_id for x in whole.collect()} <= {x.doc_id for x in good} - {120, 121, 122, 123}


def test_jobs_derive_their_columns_from_the_operators(spark, small_folder):
    folder, rows = small_folder
    found = {x.doc_id: x for x in jobs.benchmark_overlap(spark, folder).collect()}
    nothing, seven = (sha256(x.encode()).hexdigest() for x in ("", "7"))
    assert tuple(found[123])[1:] == (80, 20, 1, seven, True) and tuple(found[1])[1:] == (60, 0, 0, nothing, False)
    groups = {x.doc_id: x for x in jobs.near_duplicate_groups(spark, folder).collect()}
    assert {groups[i].component_id for i in (1, 120, 121, 122)} == {1} and len(groups[1].fingerprint) == 16
    shards = {x.doc_id: x for x in jobs.metadata_shards(spark, folder).collect()}
    assert all((shards[x[0]].size, shards[x[0]].text_crc32) == (len(x[1]) + 8, crc32(x[1].encode())) for x in rows)
    packed = jobs.packed_sequences(spark, folder).collect()
    archive = {x.doc_id: x for x in jobs.token_archive(spark, folder).collect()}
    assert all(x.length == archive[x.doc_id].n_tokens for x in packed) and archive[1].start == archive[0].n_tokens
