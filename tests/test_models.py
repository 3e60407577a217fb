"""Models checked on held-out rows and planted faults."""

from collections import Counter

from pyspark.sql import functions as F

from kibble.jobs.orders import detect_order_faults
from kibble.models import category_model, payment_model
from kibble.sources.tables import read_table


def test_title_classifier_beats_the_majority_label(spark, medium):
    catalog = read_table(spark, medium, "catalog_scrape")
    labelled = category_model.labelled_titles(catalog, read_table(spark, medium, "order_export"))
    train, test = category_model.held_out_split(labelled)
    model = category_model.train(train)
    acc = category_model.accuracy(model, test)
    majority = max(Counter(r.category for r in train.collect()).values()) / train.count()
    assert acc > max(0.8, majority + 0.1)


def test_failure_model_is_calibrated_on_held_out_rows(spark, medium):
    orders = read_table(spark, medium, "order_export").where(F.col("payment_txn_success").isin("Y", "N"))
    train, test = payment_model.split(payment_model.order_features(orders))
    scored = payment_model.score(payment_model.train(train), test)
    mean_p, rate = scored.agg(F.avg("failure_probability"), F.avg("label")).first()
    assert abs(mean_p - rate) < 0.03


def test_failure_model_finds_a_payment_type_that_always_fails(spark, medium):
    # Made-up outcomes: every payment by wallet fails.
    orders = read_table(spark, medium, "order_export").where(F.col("payment_txn_success").isin("Y", "N"))
    orders = orders.withColumn("payment_txn_success", F.when(F.col("payment_type") == "Wallet", "N").otherwise(F.col("payment_txn_success")))
    train, test = payment_model.split(payment_model.order_features(orders))
    scored = payment_model.score(payment_model.train(train), test)
    scored = scored.join(test.select("order_id", "payment_type").distinct(), "order_id")
    by_type = {r.payment_type: r.p for r in scored.groupBy("payment_type").agg(F.avg("failure_probability").alias("p")).collect()}
    assert by_type["Wallet"] > 0.8 > 0.4 > by_type["Card"]
