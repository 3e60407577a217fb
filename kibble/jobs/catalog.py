"""Catalog jobs. Each takes a session and the folder holding the shop's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.functions.text import PRICE_SQL, taxonomy_case_sql
from kibble.operators.versions import number_versions
from kibble.plans import catalog as plans
from kibble.session import materialize, scratch_path
from kibble.sources.tables import read_table

SITE = "shop.example.com"


def _catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "catalog_scrape")


def classify_catalog_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Taxonomy category of every catalog row's breadcrumb."""
    return plans.classify_catalog(_catalog(spark, base_dir))


def clean_catalog_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Displayed price text of every catalog row turned into a number."""
    return plans.clean_catalog_prices(_catalog(spark, base_dir))


def dedup_catalog_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest scrape of each SKU."""
    return plans.latest_per_sku(_catalog(spark, base_dir))


def conform_catalog_columns(spark: SparkSession, base_dir: str, site: str = SITE) -> DataFrame:
    """Catalog columns in the product layout with the shop site column."""
    return plans.conform_catalog(_catalog(spark, base_dir), site)


def build_products_from_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product dimension from the catalog table."""
    return plans.build_products(_catalog(spark, base_dir))


def product_pools(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct SKUs of the whole catalog and of the three category pools, with sizes."""
    return plans.catalog_pools(_catalog(spark, base_dir)).select("pool", "product_id", "pool_size")


def product_table_clean(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """One clean row per SKU, written as a Parquet table for later joins and read back."""
    table = plans.product_table(_catalog(spark, base_dir))
    path = out_path or scratch_path(spark, "product_table")
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def validate_catalog_rows(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Row checks of the catalog; rows with an invalid SKU or unreadable price are also
    written, whole, to a quarantine table."""
    checked = materialize(plans.validate_catalog(_catalog(spark, base_dir)), spark, "catalog_validation")
    path = quarantine_path or scratch_path(spark, "catalog_quarantine")
    source_cols = [c for c in checked.columns if c.startswith("_src_")]
    bad = checked.where(F.col("sku_invalid") | F.col("price_unreadable"))
    bad.select("sku", *[F.col(c).alias(c[len("_src_"):]) for c in source_cols], "scraped_at",
               "sku_invalid", "price_unreadable").write.mode("overwrite").parquet(path)
    return checked.select("sku", "scraped_at", "sku_invalid", "price_unreadable",
                          "breadcrumb_missing", "repeated_sku")


def track_catalog_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product history: one row per SKU and period in which title, price and breadcrumb stayed
    the same. Scrapes of one SKU and time count as one, the first by these columns."""
    state = ["name", "price", "breadcrumb"]
    scrapes = (_catalog(spark, base_dir).where(F.col("sku").isNotNull())
               .groupBy("sku", "scraped_at").agg(F.min(F.struct(*state)).alias("state")))
    versions = number_versions(scrapes, "sku", "scraped_at", "state").groupBy("sku", "version").agg(
        F.min("state").alias("state"), F.min("scraped_at").alias("valid_from"), F.count(F.lit(1)).alias("scrapes"))
    versions = materialize(versions, spark, "catalog_versions")
    following = versions.select("sku", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["sku", "version"], "left").select("sku", "version", *[f"state.{c}" for c in state], "valid_from", "valid_to", "scrapes")


# Statements of the results above in DuckDB SQL, over the tables as views.
_CATEGORY = taxonomy_case_sql("breadcrumb")
_PRICE = PRICE_SQL.format(col="price")

CLASSIFY_CATALOG_CATEGORIES_SQL = f"SELECT sku, breadcrumb, {_CATEGORY} AS product_category FROM catalog_scrape"

CLEAN_CATALOG_PRICES_SQL = f"SELECT sku, price, {_PRICE} AS price_value FROM catalog_scrape"

CONFORM_CATALOG_COLUMNS_SQL = f"""
SELECT name AS product_name, price, sku AS product_id, breadcrumb AS product_category,
       '{SITE}' AS ecommerce_website_name
FROM catalog_scrape"""

BUILD_PRODUCTS_SQL = f"""
SELECT name AS product_name, price, sku AS product_id, {_CATEGORY} AS product_category
FROM catalog_scrape"""

PRODUCT_POOLS_SQL = f"""
WITH c AS (SELECT sku, {_CATEGORY} AS cat FROM catalog_scrape WHERE sku IS NOT NULL),
m AS (
  SELECT 'all' AS pool, sku FROM c
  UNION SELECT 'favourites', sku FROM c WHERE cat IN ('food', 'treats', 'health')
  UNION SELECT 'canada', sku FROM c WHERE cat IN ('gift', 'toys', 'accessories')
  UNION SELECT 'mexico', sku FROM c WHERE cat IN ('grooming', 'fish', 'treats'))
SELECT pool, sku AS product_id, count(*) OVER (PARTITION BY pool) AS pool_size FROM m"""

VALIDATE_CATALOG_ROWS_SQL = f"""
SELECT c.sku, c.scraped_at,
       c.sku IS NULL OR c.sku = '' OR regexp_replace(c.sku, '[0-9]', '', 'g') <> '' AS sku_invalid,
       {_PRICE} IS NULL AS price_unreadable,
       c.breadcrumb IS NULL OR regexp_full_match(c.breadcrumb, '\\s*') AS breadcrumb_missing,
       coalesce(n.k > 1, false) AS repeated_sku
FROM catalog_scrape c
LEFT JOIN (SELECT sku, count(*) AS k FROM catalog_scrape WHERE sku IS NOT NULL GROUP BY sku) n
  ON c.sku = n.sku"""

TRACK_CATALOG_CHANGES_SQL = """
WITH s AS (
  SELECT sku, scraped_at, name, price, breadcrumb FROM catalog_scrape WHERE sku IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sku, scraped_at ORDER BY name NULLS FIRST, price NULLS FIRST, breadcrumb NULLS FIRST) = 1),
c AS (SELECT *, (row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR price IS DISTINCT FROM lag(price) OVER w
                 OR breadcrumb IS DISTINCT FROM lag(breadcrumb) OVER w)::INT AS changed
      FROM s WINDOW w AS (PARTITION BY sku ORDER BY scraped_at)),
v AS (SELECT *, (sum(changed) OVER (PARTITION BY sku ORDER BY scraped_at))::INT AS version FROM c)
SELECT sku, version, any_value(name) AS name, any_value(price) AS price, any_value(breadcrumb) AS breadcrumb,
       min(scraped_at) AS valid_from, lead(min(scraped_at)) OVER (PARTITION BY sku ORDER BY version) AS valid_to, count(*) AS scrapes
FROM v GROUP BY sku, version"""
