"""City jobs over the three place tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.config import LocationConfig
from kibble.operators.relational import filter_in, filter_prefix, sort_rows, union_all
from kibble.plans import locations as plans
from kibble.sources.tables import read_table


def city_tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, base_dir, "us_cities"), read_table(spark, base_dir, "ca_cities"),
            read_table(spark, base_dir, "world_cities"))


def sort_places_by_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """US places, largest population first, NULL last."""
    us = read_table(spark, base_dir, "us_cities").select("id", "city_ascii", "population")
    return sort_rows(us, [F.col("population").desc_nulls_last(), F.col("id")])


def top_places_by_population(spark: SparkSession, base_dir: str, cfg: LocationConfig = LocationConfig()) -> DataFrame:
    """The k most populous places of each city table, tagged by source."""
    us, ca, world = city_tables(spark, base_dir)

    def tagged(df: DataFrame, source: str, k: int) -> DataFrame:
        return plans.top_places(df, k).select(F.lit(source).alias("source"), "id", "city_ascii",
                                              F.col("population").cast("double").alias("population"))

    return union_all(tagged(us, "us", cfg.us_k), tagged(ca, "ca", cfg.ca_k), tagged(world, "world", cfg.world_k))


def union_city_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows of the three city tables in the location layout."""
    return plans.union_city_sources(*city_tables(spark, base_dir))


def filter_target_countries(spark: SparkSession, base_dir: str,
                            countries: tuple[str, ...] = LocationConfig().world_countries) -> DataFrame:
    """World places in the target countries (exact match)."""
    return filter_in(read_table(spark, base_dir, "world_cities"), "country", countries)


def filter_ontario_postal(spark: SparkSession, base_dir: str,
                          letters: tuple[str, ...] = LocationConfig().postal_letters) -> DataFrame:
    """Canadian places whose postal text starts with a southern-Ontario letter."""
    return filter_prefix(read_table(spark, base_dir, "ca_cities"), "postal", letters)


def build_locations_from_tables(spark: SparkSession, base_dir: str, cfg: LocationConfig = LocationConfig()) -> DataFrame:
    """The location table from the three city tables."""
    return plans.build_locations(*city_tables(spark, base_dir), cfg)


# Statements of the results above in DuckDB SQL, over the tables as views. Doubles are
# truncated toward zero before the integer cast, as Spark's cast does.
UNION_CITY_SOURCES_SQL = """
SELECT city_ascii AS city, TRY_CAST(population AS INTEGER) AS population, 'USA' AS country FROM us_cities
UNION ALL
SELECT city_ascii, TRY_CAST(population AS INTEGER), 'Canada' FROM ca_cities
UNION ALL
SELECT city_ascii, TRY_CAST(trunc(population) AS INTEGER), country FROM world_cities"""

FILTER_TARGET_COUNTRIES_SQL = """
SELECT * FROM world_cities WHERE country IN ('Australia', 'United Kingdom', 'Mexico')"""

FILTER_ONTARIO_POSTAL_SQL = """
SELECT * FROM ca_cities WHERE substring(postal, 1, 1) IN ('L', 'M', 'K', 'N')"""
