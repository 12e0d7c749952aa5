"""Turns raw documents into packed training sequences.

Each stage works on all that the one before it kept: documents in no known
language go, one document of each group of near duplicates stays, contaminated
documents go, secrets are blanked, and what is left is packed.  Every stage's
result is written to the shared work folder and read from there, so a lost
executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.decontaminate import is_contaminated, mark_passages
from shopsight.llm.find_secrets import find_secrets
from shopsight.llm.language import UNDETERMINED, identify_language, train, vocabulary, vocabulary_file
from shopsight.llm.near_duplicates import near_duplicates
from shopsight.llm.pack_sequences import pack_sequences, ranks_file
from shopsight.llm.tables import read_table, written


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose text is missing or has no letters; sets ``lang`` to the predicted language."""
    found = identify_language(docs, train(docs, vocabulary(vocabulary_file())))
    return found.where(F.col("lang_pred") != UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles.

    Rows are told apart by their place in ``docs``, so of repeated rows and of
    copies without doc_id one stays as well.
    """
    placed = docs.withColumn("_place", F.monotonically_increasing_id())
    found = near_duplicates(placed.select(F.col("_place").alias("doc_id"), "text"))
    others = written(found.where("not kept").select(F.col("doc_id").alias("_place")), "near-duplicates")
    return placed.join(others, "_place", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that consist of benchmark passages by a twentieth or more."""
    marked = mark_passages(docs, read_table(spark, folder, "benchmark"))
    return marked.where(~is_contaminated()).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps every document and puts a secret's kind in its place."""
    return find_secrets(docs, redact=True).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and their places in sequences of 1,024."""
    return pack_sequences(docs, ranks_file())


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn, from the ``documents`` of ``folder`` to packed sequences."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder), "corpus-pipeline")
    return docs
