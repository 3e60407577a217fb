"""Star schema of the shop: customers, products and an order fact whose keys all resolve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.jobs.analytics import customers_from_orders
from kibble.jobs.orders import DEDUP_ORDER_EXPORT_SQL, dedup_order_export
from kibble.plans.catalog import product_table
from kibble.session import scratch_path
from kibble.sources.tables import read_table

FACT_COLUMNS = ("order_id", "customer_id", "product_id", "datetime", "qty", "price", "amount", "payment_type", "payment_txn_success", "failure_reason")


def order_fact(orders: DataFrame) -> DataFrame:
    """One row per order with its amount; quantities outside 1 to 5 and blank payment types become NULL."""
    qty = F.when(F.col("qty").between(1, 5), F.col("qty"))
    return orders.withColumn("qty", qty).withColumn("payment_type", F.when(F.col("payment_type") != "", F.col("payment_type"))).withColumn(
        "amount", F.col("price") * F.col("qty")).select(*FACT_COLUMNS)


def with_ordered_products(products: DataFrame, fact: DataFrame) -> DataFrame:
    """``products`` and a row with nothing but its id for every ordered product that they lack."""
    ordered = fact.where("product_id IS NOT NULL").select("product_id").distinct()
    return products.unionByName(ordered.join(products, "product_id", "left_anti"), allowMissingColumns=True)


def unresolved_keys(fact: DataFrame, dimension: DataFrame, key: str) -> int:
    """Fact rows whose ``key`` isn't NULL and doesn't name exactly one row of ``dimension``."""
    known = dimension.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    used = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("orders"))
    return used.join(known, key, "left").where("rows IS NULL OR rows > 1").agg(F.coalesce(F.sum("orders"), F.lit(0))).first()[0]


def build_order_mart(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the tables ``customers``, ``products`` and ``orders`` (divided by order month) under
    ``out_dir`` and return the order fact.

    Every load replaces the tables by those of its input, so repeating one changes nothing. The keys are
    checked on the written tables; an error tells how many orders don't resolve."""
    out_dir = (out_dir or scratch_path(spark, "order_mart")).rstrip("/")
    month = F.date_format("datetime", "yyyy-MM")
    order_fact(dedup_order_export(spark, base_dir)).withColumn("order_month", month).write.mode("overwrite").partitionBy("order_month").parquet(f"{out_dir}/orders")
    fact = spark.read.parquet(f"{out_dir}/orders")
    customers_from_orders(spark, base_dir).write.mode("overwrite").parquet(f"{out_dir}/customers")
    products = product_table(read_table(spark, base_dir, "catalog_scrape"))
    with_ordered_products(products, fact).write.mode("overwrite").parquet(f"{out_dir}/products")
    for table, key in (("customers", "customer_id"), ("products", "product_id")):
        missing = unresolved_keys(fact, spark.read.parquet(f"{out_dir}/{table}"), key)
        if missing:
            raise ValueError(f"{missing} orders have a {key} that isn't exactly once in {out_dir}/{table}")
    return fact.select(*FACT_COLUMNS)


# The fact in DuckDB SQL, over the tables as views.
BUILD_ORDER_MART_SQL = f"""
WITH o AS ({DEDUP_ORDER_EXPORT_SQL}),
f AS (SELECT * REPLACE (CASE WHEN qty BETWEEN 1 AND 5 THEN qty END AS qty, nullif(payment_type, '') AS payment_type) FROM o)
SELECT order_id, customer_id, product_id, datetime, qty, price, price * qty AS amount, payment_type, payment_txn_success, failure_reason FROM f"""

