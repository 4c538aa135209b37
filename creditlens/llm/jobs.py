"""One job per corpus operator, each taking ``(spark, folder)``.

The folder holds the Parquet tables ``documents``, ``embeddings``, ``pages``, ``benchmark``
and ``labels``. Vocabulary files are read from the folder in the environment variable
TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import contamination, curve_shards, lexical_search, main_text, packing, quality, simhash, token_files, topk_search, warc_archive
from creditlens.llm.encoding import vocabulary_path
from creditlens.llm.token_counts import count_tokens
from creditlens.llm.workspace import new_folder
from creditlens.sources.tables import read_table


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    return count_tokens(read_table(spark, folder, "documents"), vocabulary_path("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches by inner product for every 50th embedding, among all others."""
    vectors = topk_search.integer_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return topk_search.top_k(vectors.where("id % 50 = 0"), vectors, 5)


def graded_labels(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id and grade of rated documents: 2 for good and harmless text, one less for each fault."""
    return read_table(spark, folder, "labels").select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, its chance of the highest grade, and whether that is enough to keep it."""
    docs = read_table(spark, folder, "documents")
    model = quality.train(docs, graded_labels(spark, folder))
    return docs.select("doc_id", quality.rate(model).alias("rated")).select("doc_id", "rated.*", quality.accepted().alias("accepted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document (3-word shingles) and its group of documents within 2 bits."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as flat token files and reads them back: place, length and checksum of each."""
    target = new_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), vocabulary_path("word_bpe_49k.json"), target, end=2)
    return token_files.read_token_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC archives and reads them back: type, size and digest of each record."""
    target = new_folder(spark, "web-archive")
    warc_archive.write_archives(read_table(spark, folder, "pages"), target, date="2024-01-01T00:00:00Z")
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return warc_archive.read_archives(spark, target).select(*columns)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's token pieces in training sequences of 4096 tokens, with the pieces' checksums."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.cut_documents(docs, vocabulary_path("word_bpe_49k.json"), end=1, capacity=4096)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 4096)


def metadata_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents in shards along a Hilbert curve through language, source and length and reads them back: shard and slot of each."""
    target = new_folder(spark, "metadata-shards")
    sharded = curve_shards.shard_by_curve(read_table(spark, folder, "documents"), ["lang", "source", "n_chars"], 24)
    curve_shards.write_shards(sharded, target)
    return spark.read.schema(sharded.schema).parquet(target).select(  # an empty table has no file to take the columns from
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    found = contamination.find_benchmark_text(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "overlap.n_words",
        contamination.hit_words().alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "overlap.items"), 256).alias("items_sha256"),
        contamination.contaminated().alias("contaminated"),
    )


def item_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match the terms of every benchmark item best."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=20)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, found where the pages of its host keep theirs."""
    found = main_text.extract(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
