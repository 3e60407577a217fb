"""Sampling rates for documents, so that expected tokens per domain meet given totals."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.llm.subwords import SubwordClassifier, labelled_sample, train, with_probabilities
from kibble.session import materialize

SAMPLE_PER_DOMAIN = 1500
# Text of good quality (1) is to be seen a quarter more often than it occurs, other text as is.
QUALITY_TARGETS = {0: 1.0, 1: 1.25}
TOLERANCE = 1e-4
MOST_STEPS = 50


def train_domains(docs: DataFrame, labels: DataFrame, label: str, domains: list, per_domain: int = SAMPLE_PER_DOMAIN) -> SubwordClassifier:
    """A classifier of domains from at most ``per_domain`` labelled texts of each."""
    texts, marks = labelled_sample(docs.select("doc_id", "text"), labels, "doc_id", label, per_domain, domains)
    return train(texts, marks, domains)


def with_posteriors(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """``docs`` with ``tokens`` (words parted by white space) and ``posterior`` (a probability for
    each domain). NULL and empty texts have no tokens."""
    def columns(texts: pa.Array, found: np.ndarray) -> dict[str, pa.Array]:
        words = pc.count_substring_regex(texts, r"[^ \t\n\v\f\r]+").cast(pa.int64())
        first = pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1])
        return {"tokens": words, "posterior": pa.ListArray.from_arrays(first, pa.array(found.ravel()))}

    return with_probabilities(docs, "text", model, columns, "tokens bigint, posterior array<double>")


def _rate(steps: list[np.ndarray], least: float) -> Column:
    rate = F.lit(max(1.0, least))
    for step in steps:
        change = sum((F.col("posterior")[k] * float(v) for k, v in enumerate(step)), F.lit(0.0))
        rate = F.greatest(F.lit(least), rate - change)
    return rate


def fit_rates(posteriors: DataFrame, targets: Mapping[int, float], least: float = 0.0) -> Column:
    """The rate of each document as an expression over its ``posterior``.

    ``targets[k]`` is what the expected tokens of domain ``k`` shall be, as a multiple of what
    they are when every document is taken once. Rates start at 1 and follow the gradient of the
    squared distance between the totals and their targets; after each step rates
    under ``least`` (0 or more) are set to it. Targets that cannot be met are met as nearly as possible. The distance is measured in the metric in which a step of full length is safe.
    Each step is one aggregate over all documents that returns one number per domain, and a
    document's rate follows from its posterior and the steps so far, so no rates are stored or
    gathered. A domain without tokens is left out. Tokens of documents without any count nowhere."""
    size = len(targets)
    p = [F.col("posterior")[k] for k in range(size)]
    first = posteriors.agg(*[F.coalesce(F.sum(F.col("tokens") * p[i] * p[j]), F.lit(0.0)) for i in range(size) for j in range(size)],
                           *[F.coalesce(F.sum(F.col("tokens") * p[i]), F.lit(0.0)) for i in range(size)]).first()
    metric = np.linalg.pinv(np.array(first[: size * size], float).reshape(size, size), rcond=1e-9)
    now = np.array(first[size * size :], float)
    wanted = now * np.array([targets[k] for k in range(size)])
    steps: list[np.ndarray] = []
    before = np.full(size, np.inf)
    while len(steps) < MOST_STEPS and min(np.abs(now - wanted).max(), np.abs(now - before).max()) > TOLERANCE * max(1.0, now.sum()):
        steps.append(metric @ (now - wanted))
        before = now
        now = np.array(posteriors.agg(*[F.sum(F.col("tokens") * p[k] * _rate(steps, least)) for k in range(size)]).first(), float)
    return _rate(steps, least)


def copies(rate: Column, key: Column) -> Column:
    """How often a document is taken: its rate, rounded up or down by a draw from its key."""
    return F.floor(rate + F.pmod(F.xxhash64(key, F.lit("mixing")), F.lit(1 << 30)) / float(1 << 30)).cast("long")


def quality_model(spark: SparkSession, tables: str) -> SubwordClassifier:
    """Learned from the quality labels of documents."""
    return train_domains(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"), "quality", list(QUALITY_TARGETS))


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """(doc_id, tokens, posterior, rate, copies) of every document for the quality targets."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = materialize(with_posteriors(docs, quality_model(spark, tables)).drop("text"), spark, "posteriors")
    mixed = found.withColumn("rate", fit_rates(found, QUALITY_TARGETS))
    return mixed.withColumn("copies", copies(F.col("rate"), F.col("doc_id")))
