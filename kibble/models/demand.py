"""Forecast how many units of each product sell in the next two weeks."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibble.operators.faults import dedup_by_fewest_faults
from kibble.sources.tables import read_table

ORIGIN = date(2024, 12, 17)
# A forecast covers one period. History is that many periods long, and the weights are learned
# from forecasts that start one, two and so on periods earlier.
PERIOD_DAYS = 14
HISTORY = 26
LESSONS = 8
INPUTS = ("average", "repeated", "fresh")


def _histories(orders: DataFrame, origin: date) -> DataFrame:
    """One row per product and ``back``, the periods by which a forecast starts before ``origin``: the
    average units of a period, those of the last one in ``repeated`` orders (the customer had
    bought the product a period earlier to the day) and ``fresh`` ones, and the ``actual`` units."""
    day = F.unix_date(F.to_date("datetime"))
    daily = orders.groupBy("product_id", "customer_id", day.alias("day")).agg(F.sum("qty").alias("units"))
    earlier = Window.partitionBy("product_id", "customer_id").orderBy("day").rangeBetween(-PERIOD_DAYS, -PERIOD_DAYS)
    period = F.floor((F.unix_date(F.lit(origin)) - 1 - F.col("day")) / PERIOD_DAYS).cast("int")
    repeated = F.when(F.col("customer_id").isNotNull() & (F.count(F.lit(1)).over(earlier) > 0), F.col("units")).otherwise(0)
    sold = (daily.select("product_id", "units", period.alias("period"), repeated.alias("repeated")).where(F.col("period") < HISTORY + LESSONS)
            .groupBy("product_id", "period").agg(F.sum("units").alias("units"), F.sum("repeated").alias("repeated")))
    starts = F.sequence(F.greatest(F.lit(0), F.col("period") - HISTORY + 1), F.least(F.lit(LESSONS), F.col("period") + 1))
    last, known = F.col("period") == F.col("back"), F.col("period") >= F.col("back")
    total = lambda where, units: F.coalesce(F.sum(F.when(where, units)), F.lit(0))
    return (sold.withColumn("back", F.explode(starts)).groupBy("product_id", "back")
            .agg((total(known, F.col("units")) / HISTORY).alias("average"), total(last, F.col("repeated")).alias("repeated"),
                 total(last, F.col("units") - F.col("repeated")).alias("fresh"), total(~known, F.col("units")).alias("actual"))
            .where("average > 0"))


def _learn(histories: DataFrame) -> list[float]:
    """Weights of the inputs by least squares, where an error counts less for products that sell much.
    Spark sums up the products of the columns; they are all that reaches the driver."""
    columns = [*INPUTS, "actual"]
    sums = [F.coalesce(F.sum(F.col(a) * F.col(b) / (1 + F.col("average"))), F.lit(0.0)) for a in INPUTS for b in columns]
    moments = np.array(histories.where("back > 0").agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first(), float).reshape(len(INPUTS), -1)
    if not moments.any():
        return [1.0, 0.0, 0.0]
    # Sums differ in their last digits with the order of rows; the rounded weights don't.
    return np.linalg.lstsq(moments[:, :-1], moments[:, -1], rcond=1e-9)[0].round(4).tolist()


def forecast_demand(orders: DataFrame, origin: date = ORIGIN) -> DataFrame:
    """One row (product_id, average, forecast) for each product sold in the 364 days before ``origin``:
    its average units in 14 days, and those expected in the 14 days from ``origin`` on.

    Later orders are not looked at. Orders without a product or with a quantity outside 1 to 5
    don't count. With no earlier history to learn from, the forecast is the average."""
    before = dedup_by_fewest_faults(orders.where(F.to_date("datetime") < F.lit(origin)))
    histories = _histories(before.where("product_id IS NOT NULL AND qty BETWEEN 1 AND 5"), origin)
    expected = sum((F.col(name) * weight for name, weight in zip(INPUTS, _learn(histories))), F.lit(0.0))
    return histories.where("back = 0").select("product_id", "average", F.greatest(F.lit(0.0), expected).alias("forecast"))


def forecast_product_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units of every product expected in the two weeks from mid-December on, to order stock by."""
    return forecast_demand(read_table(spark, base_dir, "order_export"))
