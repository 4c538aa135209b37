"""Token counts, token files and packing against the tokenizers library, row by row."""

import os
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditlens.llm import packing, token_files
from creditlens.llm.encoding import vocabulary_path
from creditlens.llm.token_counts import count_tokens

# Made-up texts: empty, null, long, odd white space, signs, special tokens, other scripts.
TEXTS = [
    "Hello world, it's a test.", "", None, "  \n\t ", "word " * 5000, "x" * 3000, "a<|endoftext|>b <|endoftext|>",
    "İstanbul Straße ﬁ é   　 日本語。가나", "!!! ??? ...", "Hello world, it's a test.", "12345 a1b2 'll 's",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, x, "extra", 7) for i, x in enumerate(TEXTS)]
    return spark.createDataFrame(rows[::-1], "doc_id long, text string, n_tokens string, length int").repartition(3)


def _expected(name, end=()):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    return [tokenizer.encode(x or "", add_special_tokens=False).ids + list(end) for x in TEXTS]


def test_counts_equal_the_library(docs):
    got = {x.doc_id: (x.n_bytes, x.n_tokens, x.over_limit) for x in count_tokens(docs, vocabulary_path("byte_bpe_50k.json")).collect()}
    ids = _expected("byte_bpe_50k.json")
    assert got == {i: (len((x or "").encode()), len(ids[i]), len(ids[i]) > 512) for i, x in enumerate(TEXTS)}


def test_token_files_round_trip(spark, docs, scratch_dir):
    folder = os.path.join(scratch_dir, "tokens")
    token_files.write_token_files(docs, vocabulary_path("word_bpe_49k.json"), folder, end=2)
    place = 0
    for row, ids in zip(token_files.read_token_files(spark, folder).orderBy("doc_id").collect(), _expected("word_bpe_49k.json", [2])):
        assert (row.start, row.n_tokens) == (place, len(ids)) and np.frombuffer(row.ids, "<u4").tolist() == ids
        place += len(ids)


def test_token_files_of_an_empty_table_and_of_null_ids(spark, scratch_dir):
    for name, rows in (("none", []), ("null", [(None, "a b"), (1, "c")])):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        token_files.write_token_files(docs, vocabulary_path("word_bpe_49k.json"), f"{scratch_dir}/{name}")
        found = token_files.read_token_files(spark, f"{scratch_dir}/{name}").orderBy("start").collect()
        assert [x.doc_id for x in found] == [x[0] for x in rows]


def test_pieces_are_whole_and_sequences_have_no_gaps(docs):
    packed = packing.pack_documents(docs, vocabulary_path("word_bpe_49k.json"), end=1, capacity=100).collect()
    for i, ids in enumerate(_expected("word_bpe_49k.json", [1])):
        pieces = sorted((x.piece, x.start, bytes(x.ids)) for x in packed if x.doc_id == i)
        assert b"".join(x[2] for x in pieces) == np.array(ids, "<u4").tobytes()
        assert [x[:2] for x in pieces] == [(k, 100 * k) for k in range(len(pieces))]
    filled = {}
    for x in sorted(packed, key=lambda x: (x.sequence_id, x.offset)):
        assert x.offset == filled.get(x.sequence_id, 0)
        filled[x.sequence_id] = x.offset + x.length
    assert max(filled.values()) <= 100


def test_plan_takes_exact_complements():
    counts = {60: 2, 40: 1, 25: 1, 15: 1, 100: 3, 50: 4, 7: 1}
    plan = packing.plan_sequences(counts, 100)
    assert sum(times for _, times in plan) == 3 + 2 + 2 + 1
    assert sum((held[x] * times for held, times in plan for x in held), 0) == sum(counts.values())


def test_complements_are_found_behind_many_that_need_a_second_piece():
    halves = [200, 201, 203, 204, 209, 210, 212, 213]
    lengths = [2000, *halves, *(2096 - 2 * x for x in halves), 1000, 701, 395]
    assert packing.Stock(dict.fromkeys(lengths, 1), 4096).complement(2000) == (1000, 701, 395)


def test_packing_keeps_repeated_rows_and_empty_tables(spark):
    rows = spark.range(1000).select(F.lit(1).alias("doc_id"), F.lit(30).cast("long").alias("length"))
    assert packing.pack(rows, 90).groupBy("sequence_id").count().where("count = 3").count() == 333
    assert packing.pack(rows.where("length < 0"), 90).count() == 0


def test_checksum_is_of_little_endian_ids(spark):
    ids = np.array([1, 70000], "<u4").tobytes()
    assert spark.createDataFrame([(bytearray(ids),)], "ids binary").select(F.crc32("ids")).first()[0] == crc32(ids)
