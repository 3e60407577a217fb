"""What was known before: order features without a look ahead, and sales before and after price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibble.config import OrderConfig
from kibble.functions.timeparts import ntz
from kibble.jobs.orders import DEDUP_ORDER_EXPORT_SQL, dedup_order_export
from kibble.operators.versions import number_versions
from kibble.session import materialize
from kibble.sources.tables import read_table

CFG = OrderConfig()
_DAY = 86_400_000_000


def orders_within(orders: DataFrame, key: str, micros: int) -> DataFrame:
    """(order_id, within): for every order with a ``key``, the orders of that key before its time ``at`` (in
    microseconds), at most ``micros`` older.

    That is the number of orders before its time less the number before the time ``micros`` earlier. Both are
    counted within one day of the key, on top of the days before, so a key with very many orders is no
    single group."""
    rows = orders.where(F.col(key).isNotNull())
    asked = F.array(F.struct(F.col("at"), F.lit(1).alias("sign"), F.lit(1).alias("counts")), F.struct((F.col("at") - micros).alias("at"), F.lit(-1).alias("sign"), F.lit(0).alias("counts")))
    times = rows.select("order_id", key, F.inline(asked)).withColumn("day", F.floor(F.col("at") / _DAY))
    before = Window.partitionBy(key, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    times = times.withColumn("today", F.coalesce(F.sum("counts").over(before), F.lit(0)))
    days = times.groupBy(key, "day").agg(F.sum("counts").alias("orders"))
    days = days.select(key, "day", F.coalesce(F.sum("orders").over(Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    return times.join(days, [key, "day"]).groupBy("order_id").agg(F.sum(F.col("sign") * (F.col("earlier") + F.col("today"))).alias("within"))


def build_order_features(spark: SparkSession, base_dir: str, recent_days: int = 30) -> DataFrame:
    """One row per order with what its customer and product had done before it. Orders at the same
    time don't count for each other, so later orders never change a row."""
    orders = dedup_order_export(spark, base_dir).select("order_id", "datetime", "payment_txn_success", "customer_id", "product_id",
                                                        F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("datetime")).alias("at"))
    orders = materialize(orders, spark, "orders_in_time")
    before = lambda *keys: Window.partitionBy(*keys).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    customer = before("customer_id")
    rows = orders.select(
        "*", F.count(F.lit(1)).over(customer).alias("customer_orders"), F.count_if(F.col("payment_txn_success") == "N").over(customer).alias("customer_failures"),
        F.floor((F.col("at") - F.max("at").over(customer)) / 1_000_000).alias("seconds_since_last"),
        F.when(F.col("product_id").isNotNull(), F.count(F.lit(1)).over(before("customer_id", "product_id"))).otherwise(0).alias("same_product_orders"))
    recent = orders_within(orders, "product_id", recent_days * _DAY).withColumnRenamed("within", f"product_orders_{recent_days}d")
    return rows.join(recent, "order_id", "left").fillna(0, [f"product_orders_{recent_days}d"]).select(
        "order_id", "datetime", "payment_txn_success", "customer_orders", "customer_failures", "seconds_since_last", "same_product_orders", f"product_orders_{recent_days}d")


def measure_price_response(spark: SparkSession, base_dir: str, cfg: OrderConfig = CFG) -> DataFrame:
    """Units sold per day of every period in which a product's list price stayed the same, and how price
    and sales changed against the period before. Of several entries from one midnight, the last one counts."""
    entries = read_table(spark, base_dir, "price_list").where("sku IS NOT NULL").groupBy("sku", "valid_from").agg(F.max_by(F.struct("list_price"), "entry_id").alias("state"))
    periods = number_versions(entries, "sku", "valid_from", "state").groupBy("sku", "version").agg(F.min("valid_from").alias("since"), F.min("state.list_price").alias("list_price"))
    periods = materialize(periods, spark, "price_periods")
    following = periods.select("sku", (F.col("version") - 1).alias("version"), F.col("since").alias("until"))
    cut = periods.join(following, ["sku", "version"], "left").select(
        "sku", "version", "list_price", F.greatest("since", ntz(cfg.start)).alias("starts"), F.least("until", ntz(cfg.end)).alias("ends")).where("starts < ends")
    cut = materialize(cut, spark, "price_periods")

    sold = dedup_order_export(spark, base_dir).where(F.col("qty").between(1, 5) & F.col("product_id").isNotNull())
    sold = sold.groupBy(F.col("product_id").alias("sku"), "datetime").agg(F.sum("qty").alias("qty"))
    within = sold.join(cut.select("sku", "version", "starts", "ends"), "sku").where("starts <= datetime AND datetime < ends")
    units = within.groupBy("sku", "version").agg(F.sum("qty").alias("units"))
    days = F.timestamp_diff("SECOND", F.col("starts"), F.col("ends")) / 86400
    rows = cut.join(units, ["sku", "version"], "left").withColumn("units", F.coalesce("units", F.lit(0).cast("long"))).withColumn("daily_units", F.col("units") / days)
    earlier = rows.select("sku", (F.col("version") + 1).alias("version"), F.col("list_price").alias("_price"), F.col("daily_units").alias("_daily"))
    return rows.join(earlier, ["sku", "version"], "left").select(
        "sku", "starts", "ends", "list_price", "units", "daily_units", F.try_divide("list_price", "_price").alias("price_ratio"), F.try_divide("daily_units", "_daily").alias("sales_ratio"))


# The results above in DuckDB SQL, over the tables as views.
BUILD_ORDER_FEATURES_SQL = f"""
WITH o AS ({DEDUP_ORDER_EXPORT_SQL})
SELECT order_id, datetime, payment_txn_success,
  (SELECT count(*) FROM o e WHERE e.customer_id = o.customer_id AND e.datetime < o.datetime) AS customer_orders,
  (SELECT count(*) FROM o e WHERE e.customer_id = o.customer_id AND e.datetime < o.datetime AND e.payment_txn_success = 'N') AS customer_failures,
  (SELECT date_diff('microsecond', max(e.datetime), o.datetime) // 1000000 FROM o e WHERE e.customer_id = o.customer_id AND e.datetime < o.datetime) AS seconds_since_last,
  (SELECT count(*) FROM o e WHERE e.customer_id = o.customer_id AND e.product_id = o.product_id AND e.datetime < o.datetime) AS same_product_orders,
  (SELECT count(*) FROM o e WHERE e.product_id = o.product_id AND e.datetime < o.datetime AND e.datetime >= o.datetime - INTERVAL 30 DAY) AS product_orders_30d
FROM o"""

MEASURE_PRICE_RESPONSE_SQL = f"""
WITH o AS ({DEDUP_ORDER_EXPORT_SQL}),
e AS (SELECT sku, valid_from, list_price FROM price_list WHERE sku IS NOT NULL QUALIFY row_number() OVER (PARTITION BY sku, valid_from ORDER BY entry_id DESC) = 1),
c AS (SELECT *, row_number() OVER w = 1 OR list_price IS DISTINCT FROM lag(list_price) OVER w AS changed FROM e WINDOW w AS (PARTITION BY sku ORDER BY valid_from)),
p AS (SELECT sku, list_price, valid_from, lead(valid_from) OVER (PARTITION BY sku ORDER BY valid_from) AS until FROM c WHERE changed),
t AS (SELECT sku, list_price, greatest(valid_from, TIMESTAMP '2022-01-01') AS starts, least(coalesce(until, TIMESTAMP '2024-12-31'), TIMESTAMP '2024-12-31') AS ends FROM p),
u AS (SELECT t.*, (SELECT coalesce(sum(qty), 0)::BIGINT FROM o WHERE o.product_id = t.sku AND qty BETWEEN 1 AND 5 AND datetime >= starts AND datetime < ends) AS units FROM t WHERE starts < ends),
d AS (SELECT *, units / (date_diff('second', starts, ends) / 86400) AS daily_units FROM u)
SELECT sku, starts, ends, list_price, units, daily_units, list_price / nullif(lag(list_price) OVER w, 0) AS price_ratio, daily_units / nullif(lag(daily_units) OVER w, 0) AS sales_ratio
FROM d WINDOW w AS (PARTITION BY sku ORDER BY starts)"""
