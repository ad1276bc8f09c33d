"""Prepare a document corpus for training: five stages, each on what the one before it kept.

Stages take (spark, docs, folder); ``folder`` holds the tables beside the
documents, such as quality labels.  All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import language_id, packing, personal_data, quality, simhash
from tablekit.llm.tables import read_table, shuffled, stored, unused


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that the model knows; one without a language gets the predicted one.

    A short text may fit several languages alike; it stays.
    """
    model = language_id.train_on_documents(docs)
    found = unused(docs, "found")
    texts = docs.withColumn(found, language_id.fitted_language(F.col("text"), model))
    kept = texts.where((F.col(f"{found}.lang_pred") != language_id.UNDETERMINED) & F.col(f"{found}.fits"))
    return kept.withColumn("lang", F.coalesce("lang", f"{found}.lang_pred")).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the co-trained classifier takes for good ones."""
    model = quality.train(docs, read_table(spark, folder, "labels"))
    found = unused(docs, "found")
    return docs.withColumn(found, quality.quality(docs, model)).where(F.col(f"{found}.score") >= 0.5).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Rows are told apart by a number of their own, so one row stays of several
    with the same id, and a document without an id stays if its group has no other.
    """
    row = unused(docs, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    ranked = rows.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row")).alias("rank"), "text")
    first = simhash.near_duplicate_groups(ranked, key="rank").where("rank <=> component_id").select(F.col("rank.row").alias(row))
    return rows.join(shuffled(first), row, "left_semi").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in every text by its kind."""
    spans = unused(docs, "spans")
    marked = docs.withColumn(spans, personal_data.personal_spans(F.col("text"), personal_data.train(docs)))
    clean = marked.withColumn("text", personal_data.redacted(F.col("text"), F.col(spans)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", near_duplicates),
    ("personal_data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents table in ``folder``; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
