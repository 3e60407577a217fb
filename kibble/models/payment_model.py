"""Estimate the chance that an order's payment fails from its other columns.

A logistic regression on one-hot payment type, country, category and weekday, plus hour,
quantity, month and log price, trained on the exported success flag. Training is a
distributed L-BFGS over the rows; the categorical vocabularies are small.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.sources.tables import read_table

CATEGORICAL = ("payment_type", "country", "product_category", "weekday")
NUMERIC = ("hour", "qty", "month", "log_price")


def _level(col: str) -> Column:
    # Category levels must be non-empty names for the encoder.
    c = F.col(col)
    return F.when(c.isNull(), F.lit("<null>")).when(c == "", F.lit("<empty>")).otherwise(c).alias(col)


def order_features(orders: DataFrame) -> DataFrame:
    """Model inputs derived from the order columns; ``label`` is 1.0 for a failed payment."""
    return orders.select(
        "order_id",
        _level("payment_type"),
        _level("country"),
        _level("product_category"),
        F.weekday(F.to_date("datetime")).cast("string").alias("weekday"),
        F.hour("datetime").cast("double").alias("hour"),
        F.coalesce(F.col("qty").cast("double"), F.lit(0.0)).alias("qty"),
        F.month("datetime").cast("double").alias("month"),
        F.coalesce(F.log1p(F.col("price")), F.lit(0.0)).alias("log_price"),
        F.when(F.col("payment_txn_success") == "N", 1.0).otherwise(0.0).alias("label"),
        F.col("payment_txn_success"),
    )


def failure_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(NUMERIC),
                                outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def split(features: DataFrame, test_share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Deterministic split by a hash of the order id."""
    test = F.pmod(F.xxhash64("order_id"), F.lit(1000)) < int(test_share * 1000)
    return features.where(~test), features.where(test)


def train(features: DataFrame) -> PipelineModel:
    return failure_pipeline().fit(features)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    out = model.transform(features)
    return out.select("order_id", "payment_txn_success", "label",
                      vector_to_array("probability").getItem(1).alias("failure_probability"))


def predict_payment_failure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order line: the recorded outcome and the modelled probability of failure. The
    model is trained on a hash-selected 80% of lines with a valid flag."""
    orders = read_table(spark, base_dir, "order_export").where(F.col("payment_txn_success").isin("Y", "N"))
    features = order_features(orders)
    training, _ = split(features)
    model = train(training)
    return score(model, features).drop("label")
