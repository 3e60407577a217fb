"""Order build jobs: from the catalog, city and name tables to the order table.

The customer table and the product pools feed both the recurring and the one-time
branch, so they are written once to the checkpoint folder and read back: the branches
then start from stored tables instead of recomputing the samples.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from kibble.config import BuildConfig
from kibble.plans import orders as plans
from kibble.plans.catalog import build_products, catalog_pools
from kibble.plans.customers import build_customers
from kibble.plans.locations import build_locations
from kibble.session import materialize, scratch_path
from kibble.sources import csv as csv_io
from kibble.sources.tables import (
    CA_CITIES_SCHEMA,
    CATALOG_TEXT_SCHEMA,
    ORDER_SCHEMA,
    US_CITIES_SCHEMA,
    WORLD_CITIES_SCHEMA,
    read_table,
)

log = logging.getLogger("kibble")


def prepare_inputs(spark: SparkSession, catalog: DataFrame, us: DataFrame, ca: DataFrame, world: DataFrame,
                   names: DataFrame, cfg: BuildConfig, name_col: str = "name") -> tuple[DataFrame, DataFrame, DataFrame]:
    """(customers, products, pools), the first and last written to the checkpoint folder."""
    locations = build_locations(us, ca, world, cfg.locations)
    customers = materialize(
        build_customers(names, locations, cfg.orders, name_col),
        spark, "customers")
    products = build_products(catalog)
    pools = materialize(catalog_pools(catalog), spark, "product_pools")
    return customers, products, pools


def _table_inputs(spark: SparkSession, base_dir: str, cfg: BuildConfig):
    return prepare_inputs(spark, read_table(spark, base_dir, "catalog_scrape"),
                          read_table(spark, base_dir, "us_cities"), read_table(spark, base_dir, "ca_cities"),
                          read_table(spark, base_dir, "world_cities"), read_table(spark, base_dir, "person_names"),
                          cfg)


def build_recurring_orders(spark: SparkSession, base_dir: str, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """Recurring customers' orders with four fortnightly repeats."""
    customers, products, pools = _table_inputs(spark, base_dir, cfg)
    return plans.build_recurring_orders(customers, products, pools, cfg.orders)


def build_one_time_orders(spark: SparkSession, base_dir: str, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """A Poisson number of one-time orders per customer."""
    customers, products, pools = _table_inputs(spark, base_dir, cfg)
    return plans.build_one_time_orders(customers, products, pools, cfg.orders)


def build_orders(spark: SparkSession, base_dir: str, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """The clean, numbered 16-column order table."""
    customers, products, pools = _table_inputs(spark, base_dir, cfg)
    return plans.build_orders(customers, products, pools, cfg.orders)


def build_dataset_from_tables(spark: SparkSession, base_dir: str, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """The final order table (faults and markdown applied) from the Parquet tables."""
    customers, products, pools = _table_inputs(spark, base_dir, cfg)
    return plans.build_dataset(customers, products, pools, cfg)


def run_dataset_build(spark: SparkSession, catalog_csv: str, us_csv: str, ca_csv: str, world_csv: str,
                      names_csv: str, out_csv: str, cfg: BuildConfig = BuildConfig()) -> tuple[DataFrame, int]:
    """End to end from files: read the catalog (multi-line, all text) and the city and
    name CSVs with declared schemas, build the final order table, write it as a CSV folder
    with a header (replacing earlier output) and report the row count.

    The table is first written as Parquet to the checkpoint folder; the CSV is written from
    that copy, so a rerun after a stop rewrites the same rows.
    """
    catalog = csv_io.read_csv_multiline(spark, catalog_csv, CATALOG_TEXT_SCHEMA)
    catalog = catalog.withColumn("scraped_at", catalog["scraped_at"].try_cast("timestamp_ntz"))
    us = csv_io.read_csv_typed(spark, us_csv, US_CITIES_SCHEMA)
    ca = csv_io.read_csv_typed(spark, ca_csv, CA_CITIES_SCHEMA)
    world = csv_io.read_csv_typed(spark, world_csv, WORLD_CITIES_SCHEMA)
    names = csv_io.read_csv_headerless(spark, names_csv, ["customer_name"])
    customers, products, pools = prepare_inputs(spark, catalog, us, ca, world, names, cfg, "customer_name")
    final = materialize(plans.build_dataset(customers, products, pools, cfg), spark, "orders")
    csv_io.write_csv(final.orderBy("order_id"), out_csv)
    rows = final.count()
    log.info("wrote %d order rows to %s", rows, out_csv)
    return final.orderBy("order_id"), rows


def export_orders_csv(spark: SparkSession, base_dir: str, out_path: str | None = None,
                      single_file: bool = False) -> DataFrame:
    """Write the order table as a headed CSV folder and read it back with its schema."""
    path = out_path or scratch_path(spark, "orders_csv")
    csv_io.write_csv(read_table(spark, base_dir, "order_export"), path, single_file=single_file)
    return csv_io.read_csv_typed(spark, path, ORDER_SCHEMA)


# The exported table read back, in DuckDB SQL over the tables as views.
EXPORT_ORDERS_CSV_SQL = "SELECT * FROM order_export"
