"""Name and customer jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kibble.config import BuildConfig
from kibble.operators.keys import row_key_columns
from kibble.operators.sampling import sample_exact_n, sample_n
from kibble.plans import customers as plans
from kibble.jobs.cities import city_tables
from kibble.plans.locations import build_locations
from kibble.sources.tables import read_table


def _names(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "person_names")


def sample_customer_names(spark: SparkSession, base_dir: str, n: int = 4000, seed: int = 1) -> DataFrame:
    """Up to ``n`` name rows at rate n / count, capped at ``n``."""
    rows = plans.name_rows(_names(spark, base_dir))
    return sample_n(rows, n, seed, "customers.sample", row_key_columns()).select("customer_name")


def top_up_name_sample(spark: SparkSession, base_dir: str, n: int = 4000, seed: int = 1) -> DataFrame:
    """Exactly ``min(n, count)`` name rows, each equally likely."""
    rows = plans.name_rows(_names(spark, base_dir))
    return sample_exact_n(rows, n, seed, "customers.exact_sample", row_key_columns()).select("customer_name")


def assign_customer_cities(spark: SparkSession, base_dir: str, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """Every name row with a location drawn uniformly from the location table."""
    locations = build_locations(*city_tables(spark, base_dir), cfg.locations)
    rows = plans.name_rows(_names(spark, base_dir))
    placed = plans.assign_locations(rows, locations, cfg.orders.seed, "names.city", row_key_columns())
    return placed.select("customer_name", "city", "country")


def build_customers(spark: SparkSession, base_dir: str, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """Sampled names with a location and a unique customer id."""
    locations = build_locations(*city_tables(spark, base_dir), cfg.locations)
    return plans.build_customers(_names(spark, base_dir), locations, cfg.orders)
