"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written to
the shared folder and read back as the next stage's ``docs``. All but the last keep the
columns of ``docs`` and drop the documents they decide against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.llm import contamination, packing, quality, simhash
from creditlens.llm.encoding import vocabulary_path
from creditlens.llm.jobs import graded_labels
from creditlens.llm.workspace import written
from creditlens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality model, trained on rated ones among ``docs``, doesn't give the highest grade.

    Null texts are rated as empty ones. Without documents nothing is rated; documents without any ratings are an error.
    """
    model = quality.train(docs, graded_labels(spark, folder))
    return docs.where(quality.accepted(quality.rate(model)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group whose SimHash fingerprints lie within 2 bits.

    Exactly one row of a group stays, also where doc_ids repeat or are null; texts without words, null ones too, make one group.
    """
    return simhash.without_near_duplicates(docs, shingle=3, distance=2)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which a twentieth or more repeats benchmark items; null and empty texts stay."""
    return contamination.without_benchmark_text(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of the remaining documents, packed into sequences of 4096 tokens; a null or empty text is its end token alone."""
    return packing.pack_documents(docs, vocabulary_path("word_bpe_49k.json"), end=1, capacity=4096)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
