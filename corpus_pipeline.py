"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables): the documents that the stage before kept and the folder
of tables with labels. Its result is written as Parquet and read again as the next stage's
documents. ``run`` returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.llm.jaccard_join import keep_one_of_each
from kibble.llm.mixing import QUALITY_TARGETS, copies, fit_rates, train_domains, with_posteriors
from kibble.llm.packing import pack, rank_file
from kibble.llm.suffix_dedup import remove_repeats
from kibble.llm.textbytes import unused_name
from kibble.llm.toxicity import score_toxicity, train_toxicity
from kibble.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that are more likely clean than toxic. Where no document is labelled toxic,
    nothing tells what toxic text is, and all are kept."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    if docs.join(labels.where("toxic = 1"), "doc_id", "left_semi").isEmpty():
        return docs
    model = train_toxicity(docs, labels)
    return score_toxicity(docs, model).where("score < 0.5").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each class whose five-word shingles are at least 80 % the same."""
    return keep_one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Texts without passages of 200 bytes and more that occur elsewhere too."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_by_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every document at least once, and good text as often as its target asks for."""
    model = train_domains(docs, spark.read.parquet(f"{tables}/labels.parquet"), "quality", list(QUALITY_TARGETS))
    judged = with_posteriors(docs, model)
    rate = fit_rates(materialize(judged.select("tokens", "posterior"), spark, "posteriors"), QUALITY_TARGETS, least=1.0)
    times = F.array_repeat(F.lit(1), copies(rate, F.col("doc_id")).cast("int"))
    return judged.withColumn(unused_name(judged.columns), F.explode(times)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids in sequences of up to 2048."""
    return pack(docs, rank_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("mixing", mix_by_quality),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), spark, name.replace(" ", "_"))
    return docs
