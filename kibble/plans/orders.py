"""Order plans: attributes, recurring and one-time orders, the numbered order table and
the full dataset with faults and the seasonal markdown.

Every random value is a keyed draw. Recurring orders are keyed by customer (and the
occurrence for values redrawn per copy); one-time orders by customer and copy number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.config import BuildConfig, OrderConfig
from kibble.functions.text import clean_price
from kibble.functions.timeparts import ntz, seasonal_adjust
from kibble.operators.assign import (
    assign_by_affinity,
    pool_sizes,
    random_int,
    random_outcome,
    random_timestamp,
    shape_time_of_day,
    weighted_choice,
)
from kibble.operators.faults import inject_faults, keep_best_per_key
from kibble.operators.keys import dense_ids
from kibble.operators.recurrence import expand_recurrence
from kibble.operators.sampling import resample_poisson, sample_fraction
from kibble.sources.tables import ORDER_COLUMNS

PARTIAL_ORDER_COLUMNS = ("product_id", "customer_name", "city", "country", "customer_id",
                         "product_name", "product_category", "price", "datetime", "qty",
                         "payment_type", "ecommerce_website_name", "payment_txn_success",
                         "failure_reason")


def draw_instant(df: DataFrame, cfg: OrderConfig, stream: str, keys: Sequence[str]) -> DataFrame:
    """``datetime``: a uniform instant in ``[start, end)`` whose time of day is then redrawn
    with the weekday-evening weights."""
    x = random_timestamp(df, "datetime", cfg.start, cfg.end, cfg.seed, f"{stream}.date", keys)
    return shape_time_of_day(x, "datetime", "datetime", cfg.weekday_hour_weights,
                             cfg.weekend_hour_weights, cfg.seed, f"{stream}.time", keys)


def add_order_attributes(df: DataFrame, cfg: OrderConfig, stream: str, keys: Sequence[str]) -> DataFrame:
    """Order time, quantity, payment type, shop site, payment outcome and reason."""
    x = draw_instant(df, cfg, stream, keys)
    x = random_int(x, "qty", cfg.qty_low, cfg.qty_high, cfg.seed, f"{stream}.qty", keys)
    x = weighted_choice(x, "payment_type", cfg.payment_weights, cfg.seed, f"{stream}.payment", keys)
    x = x.withColumn("ecommerce_website_name", F.lit(cfg.site))
    return random_outcome(x, cfg.fail_probability, cfg.failure_reasons, cfg.seed, f"{stream}.outcome", keys)


def attach_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Product title, category and raw price text of every catalog row of the SKU; several
    rows multiply the order, none gives NULLs."""
    right = products.select(F.col("product_id").alias("_pid"), "product_name", "product_category", "price")
    return df.join(right, F.col("product_id") == F.col("_pid"), "left").drop("_pid")


def _recurring(customers: DataFrame, products: DataFrame, pools: DataFrame, cfg: OrderConfig,
               sizes: dict[str, int] | None = None) -> DataFrame:
    chosen = sample_fraction(customers, cfg.recurring_fraction, cfg.seed, "recurring.customers", ["customer_id"])
    keys = ["customer_id"]
    x = assign_by_affinity(chosen, pools, cfg.affinity_rules, cfg.seed, "recurring.product", keys,
                           sizes=sizes).drop("pool")
    # Shared by every copy of the customer's order.
    x = random_timestamp(x, "datetime", cfg.start, cfg.end, cfg.seed, "recurring.date", keys)
    x = random_int(x, "qty", cfg.qty_low, cfg.qty_high, cfg.seed, "recurring.qty", keys)
    x = random_outcome(x, cfg.fail_probability, cfg.failure_reasons, cfg.seed, "recurring.outcome", keys)
    # Redrawn for every copy.
    x = expand_recurrence(x, "datetime", cfg.repeat_every_days, cfg.repeats, None, "_seq")
    copy_keys = ["customer_id", "_seq"]
    x = shape_time_of_day(x, "datetime", "datetime", cfg.weekday_hour_weights, cfg.weekend_hour_weights,
                          cfg.seed, "recurring.time", copy_keys)
    x = weighted_choice(x, "payment_type", cfg.payment_weights, cfg.seed, "recurring.payment", copy_keys)
    x = x.where(F.col("datetime") <= ntz(cfg.end)).withColumn("ecommerce_website_name", F.lit(cfg.site))
    x = attach_products(x, products)
    return x.withColumn("_kind", F.lit(0))


def one_row_per_sku(products: DataFrame) -> DataFrame:
    """One product row per SKU (one with a readable price if there is any, then the smallest by column order), so that
    a lookup never multiplies an order; a partial aggregate, safe for SKUs scraped very often."""
    known = products.where(F.col("product_id").isNotNull()).withColumn("_unreadable", clean_price("price").isNull())
    return keep_best_per_key(known, "product_id", ["_unreadable"]).drop("_unreadable")


def _one_time(customers: DataFrame, products: DataFrame, pools: DataFrame, cfg: OrderConfig,
              sizes: dict[str, int] | None = None) -> DataFrame:
    x = resample_poisson(customers, cfg.orders_per_customer, cfg.seed, "one_time.copies", ["customer_id"], "_seq")
    keys = ["customer_id", "_seq"]
    x = assign_by_affinity(x, pools, cfg.affinity_rules, cfg.seed, "one_time.product", keys,
                           sizes=sizes).drop("pool")
    x = add_order_attributes(x, cfg, "one_time", keys)
    # One catalog row per SKU keeps one row per drawn copy (the Poisson count per customer).
    x = attach_products(x, one_row_per_sku(products))
    return x.withColumn("_kind", F.lit(1))


def build_recurring_orders(customers: DataFrame, products: DataFrame, pools: DataFrame,
                           cfg: OrderConfig) -> DataFrame:
    """Orders of the recurring customers: a base order and four fortnightly repeats."""
    return _recurring(customers, products, pools, cfg).select(*PARTIAL_ORDER_COLUMNS)


def build_one_time_orders(customers: DataFrame, products: DataFrame, pools: DataFrame,
                          cfg: OrderConfig) -> DataFrame:
    """A Poisson number of independent orders per customer, each with the title, category
    and price text of one catalog row of its SKU."""
    return _one_time(customers, products, pools, cfg).select(*PARTIAL_ORDER_COLUMNS)


def build_orders(customers: DataFrame, products: DataFrame, pools: DataFrame, cfg: OrderConfig) -> DataFrame:
    """Recurring plus one-time orders as the clean 16-column table: ``order_id`` 0..n-1
    following order time, a unique ``payment_txn_id`` from the same ranking, and the price
    text cleaned to a number."""
    sizes = pool_sizes(pools)
    both = (_recurring(customers, products, pools, cfg, sizes)
            .unionByName(_one_time(customers, products, pools, cfg, sizes)))
    # A total order: time, then the draw keys, then the catalog row the lookup attached.
    order = [F.col(c).asc_nulls_first() for c in
             ("datetime", "_kind", "customer_id", "_seq", "product_name", "product_category", "price")]
    numbered = dense_ids(both, order, "order_id")
    return (numbered.withColumn("payment_txn_id", F.col("order_id"))
                    .withColumn("price", clean_price("price"))
                    .select(*ORDER_COLUMNS))


def finish_dataset(orders: DataFrame, cfg: OrderConfig) -> DataFrame:
    """Plant faults (keyed by ``order_id``), apply the seasonal markdown and sort by id."""
    dirty = inject_faults(orders, cfg.fault_fraction, cfg.fault_probability, cfg.seed, "faults",
                          ["order_id"], cfg.fault_qty_low, cfg.fault_qty_high)
    marked = dirty.withColumn("price", seasonal_adjust(F.col("price"), F.col("datetime"),
                                                       cfg.markdown_months, cfg.markdown_factor))
    return marked.orderBy("order_id").select(*ORDER_COLUMNS)


def build_dataset(customers: DataFrame, products: DataFrame, pools: DataFrame,
                  cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """The final order table from customers, products and product pools."""
    return finish_dataset(build_orders(customers, products, pools, cfg.orders), cfg.orders)
