"""Prepares a text corpus for training, in stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written out and read again as the next stage's ``docs``. All but the last return
the columns of ``docs``; the last returns pieces of training sequences.
Null ids, null texts and repeated rows pass through every stage as its operator
defines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepgate.llm.decontamination import benchmark_overlap
from stepgate.llm.language import UNDETERMINED, fit_tagger, language_of
from stepgate.llm.near_duplicates import near_duplicate_groups
from stepgate.llm.packing import pack_documents
from stepgate.llm.personal_data import personal_spans, redact
from stepgate.llm.rows import row_key
from stepgate.session import materialize, table_path

#: A document is contaminated if one in so many of its words repeats a benchmark item.
CONTAMINATED_SHARE = 20


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents with a main language, however small its share: texts that
    switch evenly between languages stay, those without letters go.

    If no document is labelled, no language is known and all texts with letters stay.
    """
    tagger = fit_tagger(docs)
    if tagger is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_of(F.col("text"), tagger)
    return docs.withColumn("__language", found).where(F.col("__language.lang") != UNDETERMINED).drop("__language")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates, and one row of each id."""
    groups = materialize(near_duplicate_groups(docs), "groups")
    copies = groups.where("doc != component").select(F.col("doc").alias("doc_id"))
    repeated = groups.where("n_rows > 1").select(F.col("doc").alias("doc_id"))
    kept = docs.join(copies, "doc_id", "left_anti")
    if repeated.isEmpty():
        return kept.select(docs.columns)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once.select(docs.columns))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more repeats benchmark items."""
    overlap = benchmark_overlap(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    bad = overlap.where(f"n_hit > 0 and {CONTAMINATED_SHARE} * n_hit >= n_words").select(F.col("key").alias("__key"))
    return docs.withColumn("__key", row_key()).join(bad, "__key", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by its kind in brackets."""
    clean = redact(docs, personal_spans(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens."""
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)
    return pieces.withColumnRenamed("doc", "doc_id")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", free_of_benchmarks),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
