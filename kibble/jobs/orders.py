"""Jobs over the exported order table: transforms, draws, faults and integrity checks.

Draws over exported rows are keyed by the row's content and its copy number among
identical rows (``index_copies``), so results do not depend on how the table is split.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibble.config import OrderConfig
from kibble.functions.text import classify_keywords
from kibble.functions.timeparts import ntz, seasonal_adjust
from kibble.operators import assign, faults, recurrence
from kibble.operators.keys import dense_ids, index_copies, row_hashes, row_key_columns
from kibble.operators.relational import except_distinct, filter_until, lookup_join
from kibble.operators.sampling import resample_poisson, sample_fraction
from kibble.plans.catalog import catalog_pools, latest_per_sku
from kibble.plans.orders import add_order_attributes as order_attributes
from kibble.session import materialize, scratch_path
from kibble.sources.tables import ORDER_COLUMNS, read_table

CFG = OrderConfig()


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_export")


def _keyed_orders(spark: SparkSession, base_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Order rows keyed by their content and copy number, with only the ``keep`` columns
    carried through the shuffle (all columns by default)."""
    return index_copies(_orders(spark, base_dir), list(ORDER_COLUMNS), keep)


def markdown_q4_prices(spark: SparkSession, base_dir: str, cfg: OrderConfig = CFG) -> DataFrame:
    """Price times the markdown factor in the markdown months."""
    o = _orders(spark, base_dir)
    return o.withColumn("price", seasonal_adjust(F.col("price"), F.col("datetime"),
                                                 cfg.markdown_months, cfg.markdown_factor))


def number_orders_by_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense numbers 0..n-1 following order time.

    Rows with equal times may be numbered in any order, so the tie-break is the row's
    position in the Parquet scan: unique, the same on every evaluation of the same files,
    and it spreads a heavily repeated timestamp over many range partitions without the
    content shuffle that split-independent draws need."""
    o = _orders(spark, base_dir).select("order_id", "datetime").withColumn("_scan_pos", F.monotonically_increasing_id())
    numbered = dense_ids(o, [F.col("datetime").asc_nulls_first(), F.col("_scan_pos")], "new_order_id")
    return numbered.select("order_id", "datetime", "new_order_id")


def except_delivered_orders(spark: SparkSession, base_dir: str, delivered_year: int = 2024) -> DataFrame:
    """Distinct order rows not among the rows of the delivered year."""
    o = _orders(spark, base_dir)
    delivered = o.where(F.year("datetime") == F.lit(delivered_year))
    return except_distinct(o, delivered)


def orders_until_cutoff(spark: SparkSession, base_dir: str, cutoff: datetime = CFG.end) -> DataFrame:
    """Orders at or before the cut-off."""
    return filter_until(_orders(spark, base_dir), "datetime", ntz(cutoff))


def lookup_order_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog title and price text of every order line's SKU (left join)."""
    o = _orders(spark, base_dir).select("order_id", "customer_id", "product_id")
    cat = read_table(spark, base_dir, "catalog_scrape")
    return lookup_join(o, cat, "product_id", "sku", {"catalog_name": "name", "catalog_price": "price"})


def draw_order_timestamps(spark: SparkSession, base_dir: str, cfg: OrderConfig = CFG) -> DataFrame:
    """A uniform instant in [start, end) per order line."""
    x = assign.random_timestamp(_keyed_orders(spark, base_dir, ["order_id"]), "drawn_at", cfg.start, cfg.end, cfg.seed,
                                "export.drawn_at", row_key_columns())
    return x.select("order_id", "drawn_at")


def shape_time_of_day(spark: SparkSession, base_dir: str, cfg: OrderConfig = CFG) -> DataFrame:
    """Each order's time of day redrawn with weekday-evening peaks, date kept."""
    x = assign.shape_time_of_day(_keyed_orders(spark, base_dir, ["order_id", "datetime"]), "datetime", "shaped_at",
                                 cfg.weekday_hour_weights, cfg.weekend_hour_weights, cfg.seed,
                                 "export.shaped_at", row_key_columns())
    return x.select("order_id", "datetime", "shaped_at")


def draw_quantities(spark: SparkSession, base_dir: str, cfg: OrderConfig = CFG) -> DataFrame:
    """A uniform quantity in [qty_low, qty_high] per order line."""
    x = assign.random_int(_keyed_orders(spark, base_dir, ["order_id"]), "qty_drawn", cfg.qty_low, cfg.qty_high, cfg.seed,
                          "export.qty", row_key_columns())
    return x.select("order_id", "qty_drawn")


def draw_payment_types(spark: SparkSession, base_dir: str, cfg: OrderConfig = CFG) -> DataFrame:
    """A weighted payment type per order line."""
    x = assign.weighted_choice(_keyed_orders(spark, base_dir, ["order_id"]), "payment_drawn", cfg.payment_weights, cfg.seed,
                               "export.payment", row_key_columns())
    return x.select("order_id", "payment_drawn")


def draw_payment_outcomes(spark: SparkSession, base_dir: str, cfg: OrderConfig = CFG) -> DataFrame:
    """A payment outcome and failure reason per order line."""
    x = assign.random_outcome(_keyed_orders(spark, base_dir, ["order_id"]), cfg.fail_probability, cfg.failure_reasons,
                              cfg.seed, "export.outcome", row_key_columns(), "success", "reason")
    return x.select("order_id", "success", "reason")


def assign_products_by_country(spark: SparkSession, base_dir: str, cfg: OrderConfig = CFG) -> DataFrame:
    """A product per order line by the country pool rules."""
    pools = catalog_pools(read_table(spark, base_dir, "catalog_scrape"))
    x = assign.assign_by_affinity(_keyed_orders(spark, base_dir, ["order_id", "country"]), pools, cfg.affinity_rules,
                                  cfg.seed, "export.product", row_key_columns())
    return x.select("order_id", "country", "pool", "product_id")


def add_order_attributes(spark: SparkSession, base_dir: str, cfg: OrderConfig = CFG) -> DataFrame:
    """Fresh order attributes for every exported customer-product line, with unique
    transaction ids following the drawn time."""
    lines = _keyed_orders(spark, base_dir, ["order_id", "customer_id", "product_id"])
    x = order_attributes(lines, cfg, "export.attributes", row_key_columns())
    x = dense_ids(x, [F.col("datetime"), *[F.col(k) for k in row_key_columns()]], "payment_txn_id")
    return x.select("order_id", "customer_id", "product_id", "datetime", "qty", "payment_type",
                    "ecommerce_website_name", "payment_txn_id", "payment_txn_success", "failure_reason")


def expand_fortnightly_repeats(spark: SparkSession, base_dir: str, cfg: OrderConfig = CFG) -> DataFrame:
    """Each order plus four fortnightly copies, up to the end instant."""
    o = _orders(spark, base_dir).select("order_id", "datetime")
    x = recurrence.expand_recurrence(o, "datetime", cfg.repeat_every_days, cfg.repeats, ntz(cfg.end))
    return x.select("order_id", "occurrence", "datetime")


def expand_repeats_until_end(spark: SparkSession, base_dir: str, cfg: OrderConfig = CFG) -> DataFrame:
    """Each order repeated every 14 days for as long as it stays at or before the end."""
    o = _orders(spark, base_dir).select("order_id", "datetime")
    x = recurrence.expand_until(o, "datetime", cfg.repeat_every_days, ntz(cfg.end))
    return x.select("order_id", "occurrence", "datetime")


def inject_order_faults(spark: SparkSession, base_dir: str, cfg: OrderConfig = CFG) -> DataFrame:
    """Planted faults in a keyed 5% sample of order lines."""
    x = faults.inject_faults(_keyed_orders(spark, base_dir), cfg.fault_fraction, cfg.fault_probability,
                             cfg.seed, "export.faults", row_key_columns(), cfg.fault_qty_low, cfg.fault_qty_high)
    return x.select(*ORDER_COLUMNS)


def detect_order_faults(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four fault flags and their count per order line."""
    return faults.detect_faults(_orders(spark, base_dir), keep=["order_id"])


def quarantine_faulty_orders(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Clean lines are returned; faulty lines and their reasons are written aside."""
    clean, faulty = faults.split_faulty(_orders(spark, base_dir))
    faulty.write.mode("overwrite").parquet(quarantine_path or scratch_path(spark, "order_quarantine"))
    return clean


def repair_order_faults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country spelling and category restored; unrecoverable values set to NULL."""
    # Of scrapes at one time the largest by column order counts, which columns after the breadcrumb cannot change.
    latest = latest_per_sku(read_table(spark, base_dir, "catalog_scrape").select("sku", "name", "price", "breadcrumb", "scraped_at"))
    categories = latest.select(F.col("sku").alias("product_id"),
                               classify_keywords("breadcrumb").alias("repaired_category"))
    return faults.repair_faults(_orders(spark, base_dir), categories)


def dedup_order_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order id, the version with the fewest faults."""
    return faults.dedup_by_fewest_faults(_orders(spark, base_dir))


def sample_recurring_customers(spark: SparkSession, base_dir: str, cfg: OrderConfig = CFG) -> DataFrame:
    """About 20% of the distinct customers, each kept independently."""
    customers = _orders(spark, base_dir).select("customer_id").distinct()
    return sample_fraction(customers, cfg.recurring_fraction, cfg.seed, "recurring.customers", ["customer_id"])


def resample_customers_poisson(spark: SparkSession, base_dir: str, cfg: OrderConfig = CFG) -> DataFrame:
    """Each distinct customer a Poisson(2.5) number of times, copies numbered."""
    customers = _orders(spark, base_dir).select("customer_id").distinct()
    return resample_poisson(customers, cfg.orders_per_customer, cfg.seed, "one_time.copies", ["customer_id"],
                            "copy")


def check_order_integrity(spark: SparkSession, base_dir: str, cfg: OrderConfig = CFG) -> DataFrame:
    """Violation counts of the order table's integrity rules, one row per rule."""
    o = _orders(spark, base_dir)
    skus = read_table(spark, base_dir, "catalog_scrape").where(F.col("sku").isNotNull()).select("sku").distinct()
    succ, reason = F.col("payment_txn_success"), F.col("failure_reason")
    mismatch = (~F.coalesce(succ.isin("Y", "N"), F.lit(False))
                | ((succ == "Y") & F.coalesce(reason != "", F.lit(False)))
                | ((succ == "N") & F.coalesce(reason == "", F.lit(True))))
    out_of_span = (F.col("datetime") < ntz(cfg.start)) | (F.col("datetime") > ntz(cfg.end))
    row_rules = o.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(mismatch).alias("reason_mismatch"),
        F.count_if(out_of_span).alias("out_of_span"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
    )
    # Lines are counted by product first, so a popular product is one row a task in the join.
    sold = o.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    unknown = sold.join(skus, sold["product_id"] == skus["sku"], "left_anti")
    # Whole rows are compared by two 64-bit hashes (with their NULL positions), so the
    # distinct count shuffles 16 bytes per row instead of every column.
    h1, h2 = row_hashes(list(ORDER_COLUMNS))
    distinct_rows = o.select(h1.alias("_h1"), h2.alias("_h2")).distinct()
    # Each kind of distinct values is counted by itself, so a task holds one kind of bare keys at a time.
    # These counts, unknown products and late rows enter as scalar subqueries.
    r = row_rules.withColumns({
        **{name: o.select(c).where(F.col(c).isNotNull()).distinct().select(F.count(F.lit(1))).scalar() for name, c in [("d_order", "order_id"), ("d_txn", "payment_txn_id")]},
        "unknown_product": unknown.select(F.coalesce(F.sum("lines"), F.lit(0))).scalar(),
        "d_rows": distinct_rows.select(F.count(F.lit(1))).scalar(),
        "late_row": late_rows(o).select(F.count(F.lit(1))).scalar(),
    })
    return r.select(F.explode(F.array(
        *[F.struct(F.lit(name).alias("rule"), expr.cast("long").alias("violations")) for name, expr in [
            ("repeated_order_id", F.col("n") - F.col("d_order")),
            ("repeated_row", F.col("n") - F.col("d_rows")),
            ("repeated_txn_id", F.col("n") - F.col("d_txn")),
            ("reason_mismatch", F.col("reason_mismatch")),
            ("out_of_span", F.col("out_of_span")),
            ("late_row", F.col("late_row")),
            ("unknown_product", F.col("unknown_product")),
            ("null_price", F.col("null_price")),
        ]])).alias("r")).select("r.rule", "r.violations")


def times_before(orders: DataFrame) -> DataFrame:
    """Per ``order_id``: its earliest and latest ``datetime`` (``min_dt``, ``max_dt``) and
    ``latest_before``, the latest time among smaller ids (NULL for the first).

    No global window is used: ids are range-partitioned; each partition's maximum is taken, a
    prefix maximum over that one-row-per-partition table is broadcast back, and each id takes
    the larger of that prefix and its partition's own running maximum.
    """
    x = orders.where(F.col("order_id").isNotNull())
    per_id = x.groupBy("order_id").agg(F.max("datetime").alias("max_dt"), F.min("datetime").alias("min_dt"))
    ranged = (per_id.repartitionByRange("order_id").sortWithinPartitions("order_id")
                    .withColumn("_pid", F.spark_partition_id()))
    # Written once so that the running maxima and the per-partition maxima see the same
    # partitions (range bounds come from a sample).
    ranged = materialize(ranged, orders.sparkSession, "late_rows")
    w_in = Window.partitionBy("_pid").orderBy("order_id").rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_run", F.max("max_dt").over(w_in))
    part_max = ranged.groupBy("_pid").agg(F.max("max_dt").alias("_pmax"))
    w_prev = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    prefix = part_max.select("_pid", F.max("_pmax").over(w_prev).alias("_prev"))
    return ranged.join(F.broadcast(prefix), "_pid").select(
        "order_id", "min_dt", "max_dt", F.greatest("_run", "_prev").alias("latest_before"))


def late_rows(orders: DataFrame) -> DataFrame:
    """Rows for which some row with a smaller ``order_id`` has a later ``datetime``, with
    ``latest_before``, the latest time among smaller ids."""
    late_ids = times_before(orders).where("latest_before > min_dt").select("order_id", "latest_before")
    return orders.select("order_id", "datetime").join(late_ids, "order_id").where("latest_before > datetime")


def late_export_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines exported after lines with later times: each with the latest earlier-
    numbered time and how many seconds it lags behind it, to size a stream's lateness
    allowance."""
    late = late_rows(_orders(spark, base_dir))
    return late.withColumn("lateness_seconds", F.timestamp_diff("SECOND", F.col("datetime"), F.col("latest_before")))


def reconcile_orders_to_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order line: unknown SKU, title matching no scrape, or ok."""
    o = _orders(spark, base_dir).select("order_id", "product_id", "product_name")
    cat = read_table(spark, base_dir, "catalog_scrape").where(F.col("sku").isNotNull())
    skus = cat.select(F.col("sku").alias("_sku")).distinct()
    names = cat.select(F.col("sku").alias("_nsku"), F.col("name").alias("_name")).where(
        F.col("_name").isNotNull()).distinct()
    x = (o.join(skus, o["product_id"] == skus["_sku"], "left")
          .join(names, (F.col("product_id") == F.col("_nsku")) & (F.col("product_name") == F.col("_name")), "left"))
    status = (F.when(F.col("_sku").isNull(), F.lit("unknown_sku"))
               .when(F.col("_nsku").isNull(), F.lit("name_mismatch"))
               .otherwise(F.lit("ok")))
    return x.select("order_id", "product_id", status.alias("status"))


def audit_prices_against_list(spark: SparkSession, base_dir: str, cfg: OrderConfig = CFG, tolerance: float = 0.001) -> DataFrame:
    """What every order line was charged against the list price of its day, with the seasonal
    markdown. Of several entries from one midnight, the last one counts.

    List entries become periods, so a line meets at most one entry and the join on the SKU
    returns one row per line; Spark splits a SKU with many lines."""
    o = _orders(spark, base_dir).select("order_id", "product_id", "datetime", "price")
    entries = read_table(spark, base_dir, "price_list").where(F.col("sku").isNotNull())
    valid = entries.groupBy("sku", "valid_from").agg(F.max_by("list_price", "entry_id").alias("list_price"))
    until = F.lead("valid_from").over(Window.partitionBy("sku").orderBy("valid_from"))
    valid = materialize(valid.withColumn("valid_to", until), spark, "list_periods")
    x = o.join(valid, (F.col("product_id") == F.col("sku")) & (F.col("datetime") >= F.col("valid_from"))
               & (F.col("valid_to").isNull() | (F.col("datetime") < F.col("valid_to"))), "left")
    expected = seasonal_adjust(F.col("list_price"), F.col("datetime"), cfg.markdown_months, cfg.markdown_factor)
    gap = F.col("price") - F.col("expected_price")
    status = (F.when(F.col("price").isNull(), "no_price").when(F.col("expected_price").isNull(), "no_list_price")
               .when(F.abs(gap) <= tolerance, "ok").when(gap > 0, "over").otherwise("under"))
    return x.withColumn("expected_price", expected).select("order_id", "product_id", "datetime", "price", "expected_price", status.alias("status"))


# Statements of the results above in DuckDB SQL, over the tables as views.
_ORDER_COLS = ", ".join(ORDER_COLUMNS)
_FLAGS = """
  (country IS NOT NULL AND country NOT IN ('USA', 'Canada', 'Australia', 'United Kingdom', 'Mexico')) AS country_fault,
  coalesce(qty < 1 OR qty > 5, false) AS qty_fault,
  coalesce(product_category = '', false) AS category_fault,
  coalesce(payment_type = '', false) AS payment_fault"""
_FAULT_COUNT = ("((country IS NOT NULL AND country NOT IN ('USA', 'Canada', 'Australia', 'United Kingdom', "
                "'Mexico'))::INT + coalesce(qty < 1 OR qty > 5, false)::INT + "
                "coalesce(product_category = '', false)::INT + coalesce(payment_type = '', false)::INT)")

MARKDOWN_Q4_PRICES_SQL = f"""
SELECT {_ORDER_COLS.replace('price,', 'CASE WHEN month(datetime) IN (10, 11, 12) THEN price * 0.75 ELSE price END AS price,')}
FROM order_export"""

EXCEPT_DELIVERED_ORDERS_SQL = """
SELECT * FROM order_export EXCEPT SELECT * FROM order_export WHERE year(datetime) = 2024"""

ORDERS_UNTIL_CUTOFF_SQL = "SELECT * FROM order_export WHERE datetime <= TIMESTAMP '2024-12-31 00:00:00'"

LOOKUP_ORDER_PRODUCTS_SQL = """
SELECT o.order_id, o.customer_id, o.product_id, c.name AS catalog_name, c.price AS catalog_price
FROM order_export o LEFT JOIN catalog_scrape c ON o.product_id = c.sku"""

EXPAND_FORTNIGHTLY_REPEATS_SQL = """
SELECT order_id, i::INT AS occurrence, datetime + to_days(CAST(14 * i AS INTEGER)) AS datetime
FROM order_export, range(0, 5) AS r(i)
WHERE datetime + to_days(CAST(14 * i AS INTEGER)) <= TIMESTAMP '2024-12-31 00:00:00'"""

EXPAND_REPEATS_UNTIL_END_SQL = """
WITH n AS (
  SELECT order_id, datetime,
         CAST(floor(date_diff('second', datetime, TIMESTAMP '2024-12-31 00:00:00') / 1209600.0) AS BIGINT) + 1 AS k
  FROM order_export WHERE datetime <= TIMESTAMP '2024-12-31 00:00:00')
SELECT order_id, i::INT AS occurrence, datetime + to_days(CAST(14 * i AS INTEGER)) AS datetime
FROM n, LATERAL (SELECT unnest(range(0, n.k)) AS i)"""

DETECT_ORDER_FAULTS_SQL = f"""
SELECT order_id, {_FLAGS}, {_FAULT_COUNT} AS fault_count FROM order_export"""

QUARANTINE_FAULTY_ORDERS_SQL = f"SELECT * FROM order_export WHERE {_FAULT_COUNT} = 0"

DEDUP_ORDER_EXPORT_SQL = f"""
SELECT {_ORDER_COLS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY {_FAULT_COUNT}, {', '.join(c + ' ASC NULLS FIRST' for c in ORDER_COLUMNS)}) AS rn
  FROM order_export)
WHERE rn = 1"""

CHECK_ORDER_INTEGRITY_SQL = """
WITH o AS (SELECT * FROM order_export),
skus AS (SELECT DISTINCT sku FROM catalog_scrape WHERE sku IS NOT NULL),
prev AS (SELECT datetime, max(datetime) OVER (ORDER BY order_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
         FROM o WHERE order_id IS NOT NULL)
SELECT 'repeated_order_id' AS rule, (SELECT count(*) - count(DISTINCT order_id) FROM o) AS violations
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM o) - (SELECT count(*) FROM (SELECT DISTINCT * FROM o))
UNION ALL SELECT 'repeated_txn_id', (SELECT count(*) - count(DISTINCT payment_txn_id) FROM o)
UNION ALL SELECT 'reason_mismatch', (SELECT count(*) FROM o WHERE coalesce(payment_txn_success NOT IN ('Y', 'N'), true)
   OR (payment_txn_success = 'Y' AND coalesce(failure_reason <> '', false))
   OR (payment_txn_success = 'N' AND coalesce(failure_reason = '', true)))
UNION ALL SELECT 'out_of_span', (SELECT count(*) FROM o WHERE datetime < TIMESTAMP '2022-01-01 00:00:00'
   OR datetime > TIMESTAMP '2024-12-31 00:00:00')
UNION ALL SELECT 'late_row', (SELECT count(*) FROM prev WHERE m > datetime)
UNION ALL SELECT 'unknown_product', (SELECT count(*) FROM o LEFT JOIN skus ON o.product_id = skus.sku WHERE skus.sku IS NULL)
UNION ALL SELECT 'null_price', (SELECT count(*) FROM o WHERE price IS NULL)"""

RECONCILE_ORDERS_TO_CATALOG_SQL = """
SELECT o.order_id, o.product_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM catalog_scrape c WHERE c.sku = o.product_id) THEN 'unknown_sku'
       WHEN NOT EXISTS (SELECT 1 FROM catalog_scrape c WHERE c.sku = o.product_id AND c.name = o.product_name)
       THEN 'name_mismatch'
       ELSE 'ok' END AS status
FROM order_export o"""

LATE_EXPORT_ROWS_SQL = """
WITH p AS (
  SELECT order_id, datetime,
         max(datetime) OVER (ORDER BY order_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM order_export WHERE order_id IS NOT NULL)
SELECT order_id, datetime, latest_before, date_diff('second', datetime, latest_before) AS lateness_seconds
FROM p WHERE latest_before > datetime"""

AUDIT_PRICES_AGAINST_LIST_SQL = """
WITH p AS (SELECT sku, valid_from, arg_max(struct_pack(p := list_price), entry_id).p AS list_price FROM price_list WHERE sku IS NOT NULL GROUP BY 1, 2),
x AS (SELECT o.*, CASE WHEN month(datetime) >= 10 THEN list_price * 0.75 ELSE list_price END AS expected_price
      FROM order_export o ASOF LEFT JOIN p ON o.product_id = p.sku AND o.datetime >= p.valid_from)
SELECT order_id, product_id, datetime, price, expected_price,
       CASE WHEN price IS NULL THEN 'no_price' WHEN expected_price IS NULL THEN 'no_list_price'
            WHEN abs(price - expected_price) <= 0.001 THEN 'ok' WHEN price > expected_price THEN 'over' ELSE 'under' END AS status
FROM x"""
