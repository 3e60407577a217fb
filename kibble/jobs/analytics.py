"""Measurements over the exported order table: profiles, shares, chains, histograms,
heavy hitters and distinct-count sketches. All are grouped aggregates with map-side
partial aggregation; totals enter as scalar subqueries, never as a global window over
the order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibble.config import COUNTRIES, POOL_CATEGORIES
from kibble.functions.faults import canonical_country, fault_count, fault_flags
from kibble.functions.timeparts import is_weekday
from kibble.operators.recurrence import repeat_chains
from kibble.plans.catalog import earliest_price_per_sku
from kibble.sources.tables import read_table

# Relative standard deviation of the distinct-count sketches (HyperLogLog++). At 1% the
# 5% error budget is five standard deviations.
DISTINCT_RSD = 0.01
# Products that the frequent-items sketch keeps.
SKETCH_ITEMS = 20_000


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_export")


def hourly_order_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of orders per hour of day, for weekdays and weekends separately."""
    o = _orders(spark, base_dir)
    kind = F.when(is_weekday(F.col("datetime")), F.lit("weekday")).otherwise(F.lit("weekend"))
    counts = (o.where(F.col("datetime").isNotNull())
               .groupBy(kind.alias("day_kind"), F.hour("datetime").alias("hour"))
               .agg(F.count(F.lit(1)).alias("orders")))
    # At most 48 aggregated rows meet in the window.
    per_kind = Window.partitionBy("day_kind")
    return counts.withColumn("share", F.col("orders") / F.sum("orders").over(per_kind))


def country_pool_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per buyer country, the share of order lines in each favourite category set."""
    sets = dict(POOL_CATEGORIES)
    cat = F.col("product_category")

    def share(cats) -> F.Column:
        return F.avg(F.when(cat.isin(*cats), 1.0).otherwise(0.0))

    return _orders(spark, base_dir).groupBy("country").agg(
        F.count(F.lit(1)).alias("orders"),
        share(sets["canada"]).alias("canada_share"),
        share(sets["mexico"]).alias("mexico_share"),
        share(sets["favourites"]).alias("favourite_share"),
    )


def recurring_order_chains(spark: SparkSession, base_dir: str, every_days: int = 14) -> DataFrame:
    """Runs of one customer's orders of one product exactly ``every_days`` apart."""
    o = _orders(spark, base_dir).where(F.col("product_id").isNotNull())
    o = o.select("customer_id", "product_id", F.to_date("datetime").alias("order_date"))
    chains = repeat_chains(o, ["customer_id", "product_id"], "order_date", every_days)
    return chains.select("customer_id", "product_id", "first_date", "last_date", "orders")


def orders_per_customer_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of customers by their number of distinct orders."""
    per_customer = (_orders(spark, base_dir).select("customer_id", "order_id").distinct()
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("k")))
    return per_customer.groupBy(F.col("k").alias("orders_per_customer")).agg(
        F.count(F.lit(1)).alias("customers"))


def top_products_by_orders(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with most order lines, with their share of all lines."""
    o = _orders(spark, base_dir)
    counts = o.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"))
    top = counts.orderBy(F.col("orders").desc(), F.col("product_id").asc()).limit(k)
    total = o.select(F.count(F.lit(1))).scalar()
    # The window sees at most k rows.
    rank = F.row_number().over(Window.orderBy(F.col("orders").desc(), F.col("product_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "product_id", "orders",
                      (F.col("orders") / total).alias("share"))


def profile_order_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shares of payment types, failures, reasons, quantities and faults. One pass counts
    everything per payment type and failure reason; the measures are sums over those few rows.
    A measure that never occurs is 0; one without a denominator is left out."""
    flags = fault_flags()
    counts = {"n": F.count(F.lit(1)), "failed": F.count_if(F.col("payment_txn_success") == "N")}
    counts |= {f"qty:{q}": F.count_if(F.col("qty") == q) for q in range(1, 6)}
    counts |= {f"fault:{name}": F.count_if(flag) for name, flag in flags.items()}
    counts["fault:any"] = F.count_if(fault_count(flags) > 0)
    kinds = _orders(spark, base_dir).groupBy("payment_type", "failure_reason").agg(*[c.alias(n) for n, c in counts.items()])
    # The window sees one row per payment type and reason.
    total = {n: F.sum(f"`{n}`").over(Window.partitionBy()) for n in counts}
    quantities = sum((total[f"qty:{q}"] for q in range(2, 6)), total["qty:1"])
    kinds = kinds.withColumns({"_rows": total["n"], "_failed": total["failed"], "_quantities": quantities})

    def measure(name: F.Column, hits: str, base: str) -> F.Column:
        return F.struct(name.alias("measure"), F.col(f"`{hits}`").alias("hits"), F.col(base).alias("base"))

    named = [n for n in counts if n != "n"]
    measures = [measure(F.lit(n), n, "_quantities" if n.startswith("qty:") else "_rows") for n in named]
    measures += [measure(F.when(F.col(c) != "", F.concat(F.lit(f"{kind}:"), F.col(c))), hits, base) for kind, c, hits, base in
                 [("payment", "payment_type", "n", "_rows"), ("reason", "failure_reason", "failed", "_failed")]]
    rows = kinds.select(F.inline(F.array(*measures))).where("measure IS NOT NULL AND base > 0")
    return rows.groupBy("measure").agg((F.sum("hits") / F.max("base")).alias("value"))


def customers_from_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per customer with the usual name, city and canonical country, and the
    number of distinct orders. Ties go to the smallest value; NULL counts only where
    nothing else occurs."""
    orders = _orders(spark, base_dir)
    usual = orders.groupBy("customer_id").agg(
        F.mode("customer_name", True).alias("customer_name"),
        F.mode("city", True).alias("city"),
        F.mode(canonical_country(F.col("country"), COUNTRIES), True).alias("country"))
    # A distinct count beside the modes would carry their state through two more aggregates.
    counts = orders.groupBy("customer_id").agg(F.count_distinct("order_id").alias("orders"))
    same = usual["customer_id"].eqNullSafe(counts["customer_id"])
    return usual.join(counts, same).select(usual["customer_id"], "customer_name", "city", "country", "orders")


def markdown_effect_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, the mean ratio of order price to the SKU's earliest catalog price."""
    o = _orders(spark, base_dir).where(F.col("price").isNotNull())
    ref = earliest_price_per_sku(read_table(spark, base_dir, "catalog_scrape")).where(
        F.col("reference_price") > 0)
    x = o.join(ref, "product_id")
    return x.groupBy(F.month("datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("price") / F.col("reference_price")).alias("mean_ratio"))


def approx_distinct_customers_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct buyers per stored country (HyperLogLog++ sketch per group)."""
    return _orders(spark, base_dir).groupBy("country").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("distinct_customers"))


def approx_distinct_products_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct products per stored category."""
    return _orders(spark, base_dir).groupBy("product_category").agg(
        F.approx_count_distinct("product_id", DISTINCT_RSD).cast("double").alias("distinct_products"))


def approx_hot_products(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all order lines, with estimated shares.

    One scan with a frequent-items sketch per task, whose size does not grow with the number
    of products. Its counts are off by at most about 0.02 % of the lines, so products a
    twentieth below ``min_share`` are reported too and none above it is missed."""
    reported = int(2 / min_share)
    sketch = _orders(spark, base_dir).agg(
        F.expr(f"approx_top_k(product_id, {reported}, {SKETCH_ITEMS})").alias("top"), F.count(F.lit(1)).alias("n"))
    items = sketch.select("n", F.inline("top"))
    return (items.where(F.col("item").isNotNull() & (F.col("count") >= 0.95 * min_share * F.col("n")))
                 .select(F.col("item").alias("product_id"), (F.col("count") / F.col("n")).alias("share_estimate")))


def count_table_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of each of the shop's input tables."""
    names = ["catalog_scrape", "us_cities", "ca_cities", "world_cities", "person_names", "order_export"]
    parts = [read_table(spark, base_dir, n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def revenue_by_month_and_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue (price times quantity) and order lines per product category, over
    lines without planted faults and with a price. Shows the fourth-quarter markdown in
    money terms."""
    o = _orders(spark, base_dir)
    clean = o.where((fault_count(fault_flags()) == 0) & F.col("price").isNotNull())
    return clean.groupBy(F.year("datetime").alias("year"), F.month("datetime").alias("month"),
                         "product_category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("price") * F.col("qty")).alias("revenue"))


def payment_failure_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure rate and reason mix per payment type and canonical buyer country, to check
    that failures do not depend on either. Lines with a blank payment type are left out."""
    o = _orders(spark, base_dir).where(F.col("payment_type") != "")
    failed = F.col("payment_txn_success") == "N"

    def reason_share(reason: str) -> F.Column:
        hit = failed & (F.col("failure_reason") == reason)
        # NULL, not an error, for a group without failures.
        return F.try_divide(F.sum(F.when(hit, 1).otherwise(0)), F.sum(F.when(failed, 1).otherwise(0)))

    return o.groupBy("payment_type", canonical_country(F.col("country"), COUNTRIES).alias("country")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.when(failed, 1.0).otherwise(0.0)).alias("failure_rate"),
        reason_share("Insufficient Funds").alias("insufficient_funds_share"),
        reason_share("Invalid Payment Details").alias("invalid_details_share"),
        reason_share("Transaction Timedout").alias("timeout_share"))


def repeat_customer_share(spark: SparkSession, base_dir: str, every_days: int = 14) -> DataFrame:
    """Per canonical buyer country: customers, customers with at least one fortnightly
    repeat chain, and their share."""
    o = _orders(spark, base_dir)
    chains = recurring_order_chains(spark, base_dir, every_days).select("customer_id").distinct()
    # A customer's country: the most frequent canonical spelling on their lines.
    homes = o.groupBy("customer_id").agg(F.mode(canonical_country(F.col("country"), COUNTRIES), True).alias("country"))
    flagged = homes.join(chains.withColumn("_repeat", F.lit(1)), "customer_id", "left")
    return flagged.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("_repeat").alias("repeat_customers"),
        (F.count("_repeat") / F.count(F.lit(1))).alias("repeat_share"))


def fault_rate_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order date: lines and the share with each planted fault and with any, to see
    whether dirt clusters in time."""
    flags = fault_flags()

    def share(flag: F.Column) -> F.Column:
        return F.avg(F.when(flag, 1.0).otherwise(0.0))

    return _orders(spark, base_dir).groupBy(F.to_date("datetime").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        share(flags["country"]).alias("country_fault_share"),
        share(flags["qty"]).alias("qty_fault_share"),
        share(flags["category"]).alias("category_fault_share"),
        share(flags["payment"]).alias("payment_fault_share"),
        share(fault_count(flags) > 0).alias("any_fault_share"))


# Statements of the results above in DuckDB SQL, over the tables as views.
HOURLY_ORDER_PROFILE_SQL = """
WITH c AS (
  SELECT CASE WHEN isodow(datetime) <= 5 THEN 'weekday' ELSE 'weekend' END AS day_kind,
         hour(datetime)::INT AS hour, count(*) AS orders
  FROM order_export WHERE datetime IS NOT NULL GROUP BY 1, 2)
SELECT day_kind, hour, orders, orders / sum(orders) OVER (PARTITION BY day_kind) AS share FROM c"""

COUNTRY_POOL_SHARES_SQL = """
SELECT country, count(*) AS orders,
  avg(CASE WHEN product_category IN ('gift', 'toys', 'accessories') THEN 1.0 ELSE 0.0 END) AS canada_share,
  avg(CASE WHEN product_category IN ('grooming', 'fish', 'treats') THEN 1.0 ELSE 0.0 END) AS mexico_share,
  avg(CASE WHEN product_category IN ('food', 'treats', 'health') THEN 1.0 ELSE 0.0 END) AS favourite_share
FROM order_export GROUP BY country"""

RECURRING_ORDER_CHAINS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, product_id, CAST(datetime AS DATE) AS d
           FROM order_export WHERE product_id IS NOT NULL AND datetime IS NOT NULL),
s AS (SELECT *, (d - DATE '1970-01-01') AS n FROM d),
g AS (SELECT *, n % 14 AS res,
             n // 14 - row_number() OVER (PARTITION BY customer_id, product_id, n % 14 ORDER BY n) AS island
      FROM s)
SELECT customer_id, product_id, min(d) AS first_date, max(d) AS last_date, count(*)::INT AS orders
FROM g GROUP BY customer_id, product_id, res, island HAVING count(*) >= 2"""

ORDERS_PER_CUSTOMER_HISTOGRAM_SQL = """
SELECT k AS orders_per_customer, count(*) AS customers
FROM (SELECT customer_id, count(DISTINCT order_id) AS k FROM order_export GROUP BY customer_id)
GROUP BY k"""

TOP_PRODUCTS_BY_ORDERS_SQL = """
SELECT row_number() OVER (ORDER BY orders DESC, product_id)::INT AS rank, product_id, orders,
       orders / (SELECT count(*) FROM order_export) AS share
FROM (SELECT product_id, count(*) AS orders FROM order_export WHERE product_id IS NOT NULL GROUP BY product_id)
ORDER BY orders DESC, product_id LIMIT 10"""

PROFILE_ORDER_EXPORT_SQL = """
WITH o AS (SELECT *,
    (country IS NOT NULL AND country NOT IN ('USA', 'Canada', 'Australia', 'United Kingdom', 'Mexico')) AS f_country,
    coalesce(qty < 1 OR qty > 5, false) AS f_qty,
    coalesce(product_category = '', false) AS f_category,
    coalesce(payment_type = '', false) AS f_payment FROM order_export),
n AS (SELECT count(*) AS rows, count(*) FILTER (WHERE payment_txn_success = 'N') AS failed,
             count(*) FILTER (WHERE qty BETWEEN 1 AND 5) AS qty_rows FROM o)
SELECT 'payment:' || payment_type AS measure, count(*) / any_value(n.rows) AS value
FROM o, n WHERE payment_type <> '' GROUP BY payment_type
UNION ALL SELECT 'failed', n.failed / n.rows FROM n WHERE n.rows > 0
UNION ALL SELECT 'reason:' || failure_reason, count(*) FILTER (WHERE payment_txn_success = 'N') / any_value(n.failed)
FROM o, n WHERE failure_reason <> '' AND n.failed > 0 GROUP BY failure_reason
UNION ALL SELECT 'qty:' || q, (SELECT count(*) FROM o WHERE qty = q) / n.qty_rows FROM n, range(1, 6) AS r(q) WHERE n.qty_rows > 0
UNION ALL SELECT 'fault:country', count(*) FILTER (WHERE f_country) / count(*) FROM o HAVING count(*) > 0
UNION ALL SELECT 'fault:qty', count(*) FILTER (WHERE f_qty) / count(*) FROM o HAVING count(*) > 0
UNION ALL SELECT 'fault:category', count(*) FILTER (WHERE f_category) / count(*) FROM o HAVING count(*) > 0
UNION ALL SELECT 'fault:payment', count(*) FILTER (WHERE f_payment) / count(*) FROM o HAVING count(*) > 0
UNION ALL SELECT 'fault:any', count(*) FILTER (WHERE f_country OR f_qty OR f_category OR f_payment) / count(*) FROM o
HAVING count(*) > 0"""

CUSTOMERS_FROM_ORDERS_SQL = """
WITH o AS (SELECT *, CASE lower(country) WHEN 'usa' THEN 'USA' WHEN 'canada' THEN 'Canada'
             WHEN 'australia' THEN 'Australia' WHEN 'united kingdom' THEN 'United Kingdom'
             WHEN 'mexico' THEN 'Mexico' ELSE country END AS canon FROM order_export),
nm AS (SELECT customer_id, customer_name AS v, count(*) AS n FROM o GROUP BY ALL),
ct AS (SELECT customer_id, city AS v, count(*) AS n FROM o GROUP BY ALL),
co AS (SELECT customer_id, canon AS v, count(*) AS n FROM o GROUP BY ALL),
pick_nm AS (SELECT customer_id, arg_min(v, (v IS NULL, -n, v)) AS v FROM nm GROUP BY customer_id),
pick_ct AS (SELECT customer_id, arg_min(v, (v IS NULL, -n, v)) AS v FROM ct GROUP BY customer_id),
pick_co AS (SELECT customer_id, arg_min(v, (v IS NULL, -n, v)) AS v FROM co GROUP BY customer_id)
SELECT c.customer_id, pick_nm.v AS customer_name, pick_ct.v AS city, pick_co.v AS country, c.orders
FROM (SELECT customer_id, count(DISTINCT order_id) AS orders FROM o GROUP BY customer_id) c
JOIN pick_nm USING (customer_id) JOIN pick_ct USING (customer_id) JOIN pick_co USING (customer_id)"""

MARKDOWN_EFFECT_BY_MONTH_SQL = """
WITH p AS (SELECT sku, scraped_at, TRY_CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) AS v
           FROM catalog_scrape WHERE sku IS NOT NULL),
f AS (SELECT sku, min(scraped_at) AS t FROM p GROUP BY sku),
r AS (SELECT p.sku, min(p.v) AS ref FROM p JOIN f ON p.sku = f.sku AND p.scraped_at = f.t GROUP BY p.sku)
SELECT month(o.datetime)::INT AS month, count(*) AS orders, avg(o.price / r.ref) AS mean_ratio
FROM order_export o JOIN r ON o.product_id = r.sku
WHERE o.price IS NOT NULL AND r.ref > 0 GROUP BY 1"""

APPROX_HOT_PRODUCTS_SQL = """
SELECT product_id, count(*) / (SELECT count(*) FROM order_export) AS share_estimate
FROM order_export WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(*) / (SELECT count(*) FROM order_export) >= 0.0095"""

COUNT_TABLE_ROWS_SQL = """
SELECT 'catalog_scrape' AS table_name, count(*) AS row_count FROM catalog_scrape
UNION ALL SELECT 'us_cities', count(*) FROM us_cities
UNION ALL SELECT 'ca_cities', count(*) FROM ca_cities
UNION ALL SELECT 'world_cities', count(*) FROM world_cities
UNION ALL SELECT 'person_names', count(*) FROM person_names
UNION ALL SELECT 'order_export', count(*) FROM order_export"""


REVENUE_BY_MONTH_AND_CATEGORY_SQL = """
SELECT year(datetime)::INT AS year, month(datetime)::INT AS month, product_category, count(*) AS orders,
       sum(price * qty) AS revenue
FROM order_export
WHERE price IS NOT NULL
  AND NOT (country IS NOT NULL AND country NOT IN ('USA', 'Canada', 'Australia', 'United Kingdom', 'Mexico'))
  AND NOT coalesce(qty < 1 OR qty > 5, false)
  AND NOT coalesce(product_category = '', false) AND NOT coalesce(payment_type = '', false)
GROUP BY 1, 2, 3"""

PAYMENT_FAILURE_RATES_SQL = """
WITH o AS (SELECT *, CASE lower(country) WHEN 'usa' THEN 'USA' WHEN 'canada' THEN 'Canada'
             WHEN 'australia' THEN 'Australia' WHEN 'united kingdom' THEN 'United Kingdom'
             WHEN 'mexico' THEN 'Mexico' ELSE country END AS canon
           FROM order_export WHERE payment_type <> '')
SELECT payment_type, canon AS country, count(*) AS orders,
       avg(CASE WHEN payment_txn_success = 'N' THEN 1.0 ELSE 0.0 END) AS failure_rate,
       count(*) FILTER (WHERE payment_txn_success = 'N' AND failure_reason = 'Insufficient Funds')
         / nullif(count(*) FILTER (WHERE payment_txn_success = 'N'), 0) AS insufficient_funds_share,
       count(*) FILTER (WHERE payment_txn_success = 'N' AND failure_reason = 'Invalid Payment Details')
         / nullif(count(*) FILTER (WHERE payment_txn_success = 'N'), 0) AS invalid_details_share,
       count(*) FILTER (WHERE payment_txn_success = 'N' AND failure_reason = 'Transaction Timedout')
         / nullif(count(*) FILTER (WHERE payment_txn_success = 'N'), 0) AS timeout_share
FROM o GROUP BY 1, 2"""

REPEAT_CUSTOMER_SHARE_SQL = f"""
WITH chains AS (SELECT DISTINCT customer_id FROM ({RECURRING_ORDER_CHAINS_SQL})),
o AS (SELECT *, CASE lower(country) WHEN 'usa' THEN 'USA' WHEN 'canada' THEN 'Canada'
             WHEN 'australia' THEN 'Australia' WHEN 'united kingdom' THEN 'United Kingdom'
             WHEN 'mexico' THEN 'Mexico' ELSE country END AS canon FROM order_export),
co AS (SELECT customer_id, canon AS v, count(*) AS n FROM o GROUP BY ALL),
home AS (SELECT customer_id, arg_min(v, (v IS NULL, -n, v)) AS country FROM co GROUP BY customer_id)
SELECT home.country, count(*) AS customers, count(chains.customer_id) AS repeat_customers,
       count(chains.customer_id) / count(*) AS repeat_share
FROM home LEFT JOIN chains USING (customer_id) GROUP BY home.country"""


FAULT_RATE_BY_DAY_SQL = """
WITH o AS (SELECT CAST(datetime AS DATE) AS order_date,
    (country IS NOT NULL AND country NOT IN ('USA', 'Canada', 'Australia', 'United Kingdom', 'Mexico')) AS fc,
    coalesce(qty < 1 OR qty > 5, false) AS fq,
    coalesce(product_category = '', false) AS fk,
    coalesce(payment_type = '', false) AS fp FROM order_export)
SELECT order_date, count(*) AS orders, avg(fc::INT::DOUBLE) AS country_fault_share,
       avg(fq::INT::DOUBLE) AS qty_fault_share, avg(fk::INT::DOUBLE) AS category_fault_share,
       avg(fp::INT::DOUBLE) AS payment_fault_share, avg((fc OR fq OR fk OR fp)::INT::DOUBLE) AS any_fault_share
FROM o GROUP BY order_date"""
