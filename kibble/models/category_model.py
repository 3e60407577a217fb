"""Predict a product category from its title where the breadcrumb gives none.

Titles labelled by the breadcrumb taxonomy (catalog rows, plus the title-category pairs
seen in the order export) train a multinomial logistic regression on TF-IDF weights of
hashed title words and word pairs. Hashing needs no vocabulary on the driver; each
L-BFGS iteration is one distributed aggregation of a gradient whose size is fixed by the
hash width and the number of categories, not by the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.config import DEFAULT_CATEGORY
from kibble.functions.text import classify_keywords
from kibble.sources.tables import read_table

# Hashed title-word slots; titles use a few thousand distinct words.
HASH_FEATURES = 1 << 15


def labelled_titles(catalog: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """(title, category) pairs whose category comes from a keyword hit."""
    cat = catalog.select(F.col("name").alias("title"), classify_keywords("breadcrumb").alias("category"))
    if orders is not None:
        seen = orders.select(F.col("product_name").alias("title"), F.col("product_category").alias("category"))
        cat = cat.unionByName(seen)
    return (cat.where(F.col("title").isNotNull() & F.col("category").isNotNull()
                      & (F.col("category") != "") & (F.col("category") != DEFAULT_CATEGORY))
               .distinct())


def title_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="label", handleInvalid="skip"),
        RegexTokenizer(inputCol="title", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=HASH_FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])


def train(labelled: DataFrame) -> PipelineModel:
    return title_pipeline().fit(labelled)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``predicted_category`` and its ``confidence`` to rows with a ``title``."""
    labels = model.stages[0].labels
    scored = model.transform(rows.withColumn("category", F.lit(labels[0])))
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    out = to_name.transform(scored)
    best = F.array_max(vector_to_array(F.col("probability")))
    return out.withColumn("confidence", best).drop("words", "pairs", "terms", "tf", "features", "rawPrediction",
                                                     "probability", "prediction", "label", "category")


def held_out_split(labelled: DataFrame, test_share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """A deterministic split by a hash of the title."""
    bucket = F.pmod(F.xxhash64("title"), F.lit(1000)) < int(test_share * 1000)
    return labelled.where(~bucket), labelled.where(bucket)


def accuracy(model: PipelineModel, test: DataFrame) -> float:
    scored = predict(model, test.withColumnRenamed("category", "truth"))
    return scored.agg(F.avg((F.col("predicted_category") == F.col("truth")).cast("double"))).first()[0]


def learn_category_from_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog rows whose breadcrumb is missing or matches no keyword, with a category
    predicted from the title."""
    catalog = read_table(spark, base_dir, "catalog_scrape")
    orders = read_table(spark, base_dir, "order_export")
    model = train(labelled_titles(catalog, orders))
    unlabelled = catalog.where(classify_keywords("breadcrumb") == F.lit(DEFAULT_CATEGORY)).select(
        "sku", F.col("name").alias("title"), "breadcrumb")
    return predict(model, unlabelled.where(F.col("title").isNotNull()))
