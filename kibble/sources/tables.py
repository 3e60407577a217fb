"""Declared schemas of the shop's tables and a reader for their Parquet copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _TS = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CATALOG_COLUMNS = ("sku", "name", "price", "breadcrumb", "brand", "url", "description",
                   "rating", "review_count", "scraped_at")

CATALOG_SCHEMA = _schema(*[(c, _S) for c in CATALOG_COLUMNS[:-1]], ("scraped_at", _TS))
# Every catalog column as text, as a scraped CSV is read.
CATALOG_TEXT_SCHEMA = _schema(*[(c, _S) for c in CATALOG_COLUMNS])

US_CITIES_SCHEMA = _schema(
    ("city", _S), ("city_ascii", _S), ("state_id", _S), ("state_name", _S), ("county_name", _S),
    ("lat", _D), ("lng", _D), ("population", _L), ("density", _D), ("timezone", _S),
    ("zips", _S), ("id", _L))
CA_CITIES_SCHEMA = _schema(
    ("city", _S), ("city_ascii", _S), ("province_id", _S), ("province_name", _S),
    ("lat", _D), ("lng", _D), ("population", _L), ("density", _D), ("timezone", _S),
    ("postal", _S), ("id", _L))
WORLD_CITIES_SCHEMA = _schema(
    ("city", _S), ("city_ascii", _S), ("lat", _D), ("lng", _D), ("country", _S), ("iso2", _S),
    ("iso3", _S), ("admin_name", _S), ("capital", _S), ("population", _D), ("id", _L))
NAMES_SCHEMA = _schema(("name", _S))

ORDER_COLUMNS = ("order_id", "product_id", "customer_name", "city", "country", "customer_id",
                 "product_name", "product_category", "price", "datetime", "qty", "payment_type",
                 "ecommerce_website_name", "payment_txn_id", "payment_txn_success",
                 "failure_reason")
ORDER_SCHEMA = _schema(
    ("order_id", _L), ("product_id", _S), ("customer_name", _S), ("city", _S), ("country", _S),
    ("customer_id", _L), ("product_name", _S), ("product_category", _S), ("price", _D),
    ("datetime", _TS), ("qty", _L), ("payment_type", _S), ("ecommerce_website_name", _S),
    ("payment_txn_id", _L), ("payment_txn_success", _S), ("failure_reason", _S))

PRICE_LIST_SCHEMA = _schema(("entry_id", _L), ("sku", _S), ("valid_from", _TS), ("list_price", _D))

SCHEMAS: dict[str, T.StructType] = {
    "catalog_scrape": CATALOG_SCHEMA,
    "us_cities": US_CITIES_SCHEMA,
    "ca_cities": CA_CITIES_SCHEMA,
    "world_cities": WORLD_CITIES_SCHEMA,
    "person_names": NAMES_SCHEMA,
    "order_export": ORDER_SCHEMA,
    "price_list": PRICE_LIST_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; the shop's own tables get their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
