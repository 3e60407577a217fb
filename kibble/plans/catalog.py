"""Catalog plans: product dimension, classification, latest scrape per SKU, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.functions.text import classify_keywords, clean_price, trimmed_is_blank
from kibble.operators.assign import product_pools
from kibble.operators.relational import conform_columns

PRODUCT_COLUMNS = ("product_name", "price", "product_id", "product_category")


def conform_catalog(catalog: DataFrame, site: str) -> DataFrame:
    """Catalog columns renamed to the product layout, plus the constant shop site."""
    return conform_columns(
        catalog,
        {"product_name": "name", "price": "price", "product_id": "sku", "product_category": "breadcrumb"},
        constants={"ecommerce_website_name": site},
        order=["product_name", "price", "product_id", "product_category", "ecommerce_website_name"],
    )


def build_products(catalog: DataFrame) -> DataFrame:
    """One product row per catalog row: title, raw price text, SKU and the breadcrumb's
    taxonomy category. The catalog is not deduplicated."""
    return catalog.select(
        F.col("name").alias("product_name"),
        F.col("price"),
        F.col("sku").alias("product_id"),
        classify_keywords("breadcrumb").alias("product_category"),
    )


def classify_catalog(catalog: DataFrame) -> DataFrame:
    """``sku``, ``breadcrumb`` and its taxonomy category, one row per catalog row."""
    return catalog.select("sku", "breadcrumb", classify_keywords("breadcrumb").alias("product_category"))


def clean_catalog_prices(catalog: DataFrame) -> DataFrame:
    """``sku``, price text and its numeric value (NULL when unreadable)."""
    return catalog.select("sku", "price", clean_price("price").alias("price_value"))


def latest_per_sku(catalog: DataFrame) -> DataFrame:
    """The latest scrape of each non-NULL SKU, all columns unchanged.

    A ``max`` over a struct led by ``scraped_at`` is a partial aggregate: each task keeps one
    row per SKU before the shuffle, so a SKU scraped very often costs nothing extra. Ties at
    the latest time keep the largest row by column order.
    """
    cols = catalog.columns
    others = [c for c in cols if c not in ("sku", "scraped_at")]
    packed = F.struct(F.col("scraped_at"), *[F.col(c) for c in others])
    best = catalog.where(F.col("sku").isNotNull()).groupBy("sku").agg(F.max(packed).alias("_b"))
    return best.select(F.col("sku"), *[F.col(f"_b.{c}").alias(c) for c in others],
                       F.col("_b.scraped_at").alias("scraped_at")).select(*cols)


def earliest_price_per_sku(catalog: DataFrame) -> DataFrame:
    """``product_id`` and ``reference_price``: the cleaned price of the SKU's earliest
    scrape; ties at that time take the smallest price."""
    v = clean_price("price")
    # Earliest time first, then readable prices before unreadable ones, then the smallest.
    packed = F.struct(F.col("scraped_at"), v.isNull().alias("missing"), v.alias("v"))
    first = (catalog.where(F.col("sku").isNotNull())
             .groupBy("sku").agg(F.min(packed).alias("_f")))
    return first.select(F.col("sku").alias("product_id"), F.col("_f.v").alias("reference_price"))


def product_table(catalog: DataFrame) -> DataFrame:
    """Join-ready products: one row per SKU from its latest scrape, with category and a
    numeric price."""
    latest = latest_per_sku(catalog)
    return latest.select(
        F.col("sku").alias("product_id"),
        F.col("name").alias("product_name"),
        classify_keywords("breadcrumb").alias("product_category"),
        F.col("price").alias("price_text"),
        clean_price("price").alias("price_value"),
        F.col("scraped_at"),
    )


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """Per catalog row: ``sku``, ``scraped_at`` and flags for an invalid SKU, unreadable
    price, missing breadcrumb and a SKU scraped more than once. SKU repeats are counted
    with a grouped count joined back (no window over a possibly huge SKU group)."""
    counts = (catalog.where(F.col("sku").isNotNull()).groupBy("sku")
              .agg(F.count(F.lit(1)).alias("_scrapes")))
    x = catalog.join(counts, "sku", "left")
    sku = F.col("sku")
    return x.select(
        "sku", "scraped_at",
        (sku.isNull() | (sku == "") | (F.regexp_replace(sku, "[0-9]", "") != "")).alias("sku_invalid"),
        clean_price("price").isNull().alias("price_unreadable"),
        trimmed_is_blank(F.col("breadcrumb")).alias("breadcrumb_missing"),
        F.coalesce(F.col("_scrapes") > 1, F.lit(False)).alias("repeated_sku"),
        *[F.col(c).alias(f"_src_{c}") for c in catalog.columns if c not in ("sku", "scraped_at")],
    )


def catalog_pools(catalog: DataFrame) -> DataFrame:
    """Product pools (``pool``, ``product_id``, ``pool_index``, ``pool_size``) from the
    taxonomy categories of the catalog rows."""
    return product_pools(build_products(catalog))
