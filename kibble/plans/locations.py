"""Location plans: conform the three city sources, take the most populous places and
stack them into one location table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.config import LocationConfig
from kibble.operators.relational import filter_in, filter_prefix, sort_rows, top_k, union_all

LOCATION_COLUMNS = ("city", "population", "country")


def _conform(df: DataFrame, country) -> DataFrame:
    # Doubles are truncated toward zero; out-of-range values become NULL.
    return df.select(F.col("city_ascii").alias("city"),
                     F.col("population").try_cast("int").alias("population"),
                     country.alias("country"))


def conform_us(us: DataFrame) -> DataFrame:
    return _conform(us, F.lit("USA"))


def conform_ca(ca: DataFrame) -> DataFrame:
    return _conform(ca, F.lit("Canada"))


def conform_world(world: DataFrame) -> DataFrame:
    return _conform(world, F.col("country"))


def union_city_sources(us: DataFrame, ca: DataFrame, world: DataFrame) -> DataFrame:
    """Every row of the three sources as ``city``, ``population`` (int), ``country``."""
    return union_all(conform_us(us), conform_ca(ca), conform_world(world), by_name=True)


def top_places(df: DataFrame, k: int) -> DataFrame:
    """The ``k`` most populous rows (NULL population last), ties cut by ``id``."""
    return top_k(df, "population", k, tie_break=["id"])


def build_locations(us: DataFrame, ca: DataFrame, world: DataFrame,
                    cfg: LocationConfig = LocationConfig()) -> DataFrame:
    """Most populous US places, southern-Ontario Canadian places and places of the target
    countries, stacked and ordered by population descending. Each source is cut to its
    top-k before the union, so at most ``us_k + ca_k + world_k`` rows remain."""
    us_top = conform_us(top_places(us, cfg.us_k))
    ca_top = conform_ca(top_places(filter_prefix(ca, "postal", cfg.postal_letters), cfg.ca_k))
    world_top = conform_world(top_places(filter_in(world, "country", cfg.world_countries), cfg.world_k))
    stacked = union_all(us_top, ca_top, world_top, by_name=True)
    return sort_rows(stacked, [F.col("population").desc_nulls_last(), F.col("country"), F.col("city")])
