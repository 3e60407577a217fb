"""Toxicity scores from averaged subword embeddings."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.llm.subwords import SubwordClassifier, labelled_sample, train, with_probabilities

# Labelled texts that a model learns from, per class.
SAMPLE_PER_CLASS = 1500


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> SubwordClassifier:
    """Learn from texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1;
    at most ``per_class`` of each, chosen by a hash of doc_id. Rows without a label count for
    nothing. Without any labelled text every score is 0.5."""
    texts, marks = labelled_sample(docs.select("doc_id", "text"), labels, "doc_id", "toxic", per_class, (0, 1))
    return train(texts, marks, (0, 1))


def score_toxicity(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic. All of a text counts.
    NULL and empty texts get the model's score for a text without words."""
    return with_probabilities(docs, "text", model, lambda _, p: {"score": pa.array(p[:, 1])}, "score double")


def learn_from(spark: SparkSession, tables: str) -> SubwordClassifier:
    """A model of the labelled documents but for a held-out fifth."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out())
    return train_toxicity(spark.read.parquet(f"{tables}/documents.parquet"), labels)


def held_out() -> F.Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity: (doc_id, held_out, score, predicted)."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, learn_from(spark, tables))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
