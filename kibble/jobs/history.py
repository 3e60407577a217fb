"""Continuing an exported order history beyond its end."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.config import OrderConfig
from kibble.functions.timeparts import ntz, plus_days, seasonal_adjust
from kibble.jobs.analytics import customers_from_orders, recurring_order_chains
from kibble.operators.assign import assign_by_affinity, shape_time_of_day
from kibble.operators.keys import dense_ids
from kibble.operators.sampling import resample_poisson
from kibble.plans.catalog import catalog_pools, product_table
from kibble.plans.orders import add_order_attributes
from kibble.session import materialize
from kibble.sources.tables import ORDER_COLUMNS, read_table

CFG = OrderConfig(start=datetime(2024, 12, 31), end=datetime(2025, 3, 31))


def chain_lines(orders: DataFrame, chains: DataFrame, every_days: int, columns: list[str]) -> DataFrame:
    """``chains`` with ``columns`` of one of their order lines, a line with a valid quantity if there is any."""
    within = (F.to_date("datetime").between(F.col("first_date"), F.col("last_date"))
              & (F.datediff(F.to_date("datetime"), F.col("first_date")) % every_days == 0))
    key = ["customer_id", "product_id", "first_date"]
    lines = orders.select("customer_id", "product_id", "datetime", "order_id", *columns).join(chains, ["customer_id", "product_id"]).where(within)
    valid = F.coalesce(F.col("qty").between(1, 5), F.lit(False))
    best = lines.groupBy(*key, "last_date", "orders").agg(F.min(F.struct((~valid).alias("invalid"), "datetime", "order_id", *columns)).alias("line"))
    return best.select(*key, "last_date", "orders", *[f"line.{c}" for c in columns])


def _repeats(spark: SparkSession, base_dir: str, cfg: OrderConfig) -> DataFrame:
    """The dates that chains of orders still lack, each chain being cut off by the old end."""
    chains = recurring_order_chains(spark, base_dir, cfg.repeat_every_days)
    full = cfg.repeats + 1
    open_ = chains.where((F.col("orders") < full) & (plus_days(F.col("last_date").cast("timestamp_ntz"), F.lit(cfg.repeat_every_days)) >= ntz(cfg.start)))
    lines = chain_lines(read_table(spark, base_dir, "order_export"), open_, cfg.repeat_every_days, ["qty", "payment_txn_success", "failure_reason"])
    x = lines.withColumn("_copy", F.explode(F.sequence(F.lit(1), full - F.col("orders"))))
    x = x.withColumn("_date", plus_days(F.col("last_date").cast("timestamp_ntz"), F.col("_copy") * cfg.repeat_every_days))
    keys = ["customer_id", "product_id", "_date"]
    # What the chain keeps replaces what is drawn; time of day and payment type are drawn anew.
    kept = x.select(*keys, F.when(F.col("qty").between(1, 5), F.col("qty")).alias("_qty"), F.col("payment_txn_success").alias("_success"), F.col("failure_reason").alias("_reason"))
    drawn = add_order_attributes(kept, cfg, "history.repeat", keys)
    drawn = shape_time_of_day(drawn, "_date", "datetime", cfg.weekday_hour_weights, cfg.weekend_hour_weights, cfg.seed, "history.repeat.time", keys)
    return drawn.withColumns({"qty": F.coalesce("_qty", "qty"), "payment_txn_success": F.col("_success"), "failure_reason": F.col("_reason"), "_copy": F.lit(0),
                              "origin": F.lit("repeat")}).drop("_date", "_qty", "_success", "_reason")


def extend_order_history(spark: SparkSession, base_dir: str, cfg: OrderConfig = CFG, history_days: int = 1095) -> DataFrame:
    """New order lines for the time from ``cfg.start`` up to ``cfg.end``, marked by ``origin``.

    ``repeat``: chains of fortnightly orders that the end of the export cut off go on until they have
    their full number of dates. ``one_time``: every customer gets a Poisson number of further lines, as many a day
    as in the ``history_days`` before. Order and payment numbers continue those of the export, in order of time."""
    orders = read_table(spark, base_dir, "order_export")
    customers = materialize(customers_from_orders(spark, base_dir).drop("orders"), spark, "customers")
    pools = materialize(catalog_pools(read_table(spark, base_dir, "catalog_scrape")), spark, "product_pools")
    rate = cfg.orders_per_customer * (cfg.end - cfg.start).days / history_days
    keys = ["customer_id", "_copy"]
    one_time = resample_poisson(customers.select("customer_id", "country"), rate, cfg.seed, "history.copies", ["customer_id"], "_copy")
    one_time = assign_by_affinity(one_time, pools, cfg.affinity_rules, cfg.seed, "history.product", keys).drop("pool", "country")
    one_time = add_order_attributes(one_time, cfg, "history.one_time", keys).withColumn("origin", F.lit("one_time"))

    lines = one_time.unionByName(_repeats(spark, base_dir, cfg)).join(customers, "customer_id")
    products = product_table(read_table(spark, base_dir, "catalog_scrape")).select("product_id", "product_name", "product_category", F.col("price_value").alias("price"))
    lines = lines.join(products, "product_id", "left").withColumn("price", seasonal_adjust(F.col("price"), F.col("datetime"), cfg.markdown_months, cfg.markdown_factor))
    last = orders.agg(F.max("order_id"), F.max("payment_txn_id")).first()
    numbered = dense_ids(lines, [F.col(c).asc_nulls_first() for c in ("datetime", "origin", "customer_id", "product_id", "_copy")], "_number")
    order_id, payment_id = (F.col("_number") + F.lit(0 if value is None else value + 1) for value in last)
    return numbered.withColumns({"order_id": order_id, "payment_txn_id": payment_id}).select(*ORDER_COLUMNS, "origin")
