"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibble.sources.tables import read_table

LISTED = 5
LEAST_CUSTOMERS = 2


def related_products(orders: DataFrame, listed: int = LISTED, least: int = LEAST_CUSTOMERS) -> DataFrame:
    """For every product up to ``listed`` others that at least ``least`` of its customers bought
    too, by the share of common customers among those of either product.

    Repeated orders count once. Products with too few customers are left out before customers are
    joined, and each pair is counted in one direction only."""
    bought = orders.where("customer_id IS NOT NULL AND product_id IS NOT NULL").select("customer_id", "product_id").distinct()
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") >= least)
    known = bought.join(buyers, "product_id")
    a, b = known.alias("a"), known.alias("b")
    both = (a.join(b, F.expr("a.customer_id = b.customer_id AND a.product_id < b.product_id"))
            .groupBy(F.col("a.product_id").alias("one"), F.col("b.product_id").alias("other"))
            .agg(F.count(F.lit(1)).alias("customers"), F.first(F.col("a.buyers") + F.col("b.buyers")).alias("buyers"))
            .where(F.col("customers") >= least))
    ways = F.array(F.struct(F.col("one").alias("product_id"), F.col("other").alias("related_product_id")),
                   F.struct(F.col("other").alias("product_id"), F.col("one").alias("related_product_id")))
    pairs = both.select(F.explode(ways).alias("way"), "customers", (F.col("customers") / (F.col("buyers") - F.col("customers"))).alias("similarity"))
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "related_product_id")
    return (pairs.select("way.*", "customers", "similarity").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= listed)
            .select("product_id", "rank", "related_product_id", "customers", "similarity"))


def recommend_related_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to five suggestions for every product's page, from what its buyers also bought."""
    return related_products(read_table(spark, base_dir, "order_export"))


# The result above in DuckDB SQL, over the tables as views.
RECOMMEND_RELATED_PRODUCTS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, product_id FROM order_export WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS buyers FROM d GROUP BY product_id),
p AS (SELECT a.product_id, b.product_id AS related_product_id, count(*) AS customers
      FROM d a JOIN d b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL HAVING count(*) >= 2),
s AS (SELECT p.*, customers / (x.buyers + y.buyers - customers) AS similarity
      FROM p JOIN n x ON x.product_id = p.product_id JOIN n y ON y.product_id = p.related_product_id)
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, related_product_id))::INT AS rank,
       related_product_id, customers, similarity
FROM s QUALIFY rank <= 5"""
