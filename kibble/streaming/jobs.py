"""Streaming jobs over arriving catalog scrapes and order lines.

Each ``run_*`` function reads Parquet files arriving in a folder, runs until everything
present has been processed (``availableNow``) and returns the sink's content. Running it
again with the same ``out_dir`` resumes from the checkpoint: files already processed are
not read again. The ``*_stream`` wrappers take the folder of the shop's tables and read
one table from it as the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kibble.config import OrderConfig
from kibble.functions.faults import fault_count, fault_flags, fault_reasons
from kibble.functions.text import classify_keywords, taxonomy_case_sql
from kibble.functions.timeparts import seasonal_adjust
from kibble.jobs.orders import DEDUP_ORDER_EXPORT_SQL, MARKDOWN_Q4_PRICES_SQL, QUARANTINE_FAULTY_ORDERS_SQL, times_before
from kibble.operators.faults import inject_faults, keep_best_per_key
from kibble.operators.keys import COPY, ROW_HASH, ROW_HASH2, index_copies, row_key_columns
from kibble.plans.catalog import latest_per_sku
from kibble.session import materialize, scratch_path
from kibble.sources.tables import CATALOG_SCHEMA, ORDER_COLUMNS, ORDER_SCHEMA
from kibble.streaming.sinks import (
    append_to_files,
    read_or_empty,
    run_to_end,
    store_table,
    table_stream,
    write_each_batch,
    write_reduced,
)

CFG = OrderConfig()


def _paths(out_dir: str) -> tuple[str, str]:
    out_dir = out_dir.rstrip("/")
    return f"{out_dir}/data", f"{out_dir}/_checkpoint"


def _table(out_dir: str) -> str:
    """Where a sink with one row per key lies."""
    return f"{out_dir.rstrip('/')}/table"


def run_classify_catalog(spark: SparkSession, folder: str, out_dir: str, file_glob: str = "*.parquet",
                         max_files: int | None = None) -> DataFrame:
    """Append product rows with their taxonomy category as scrapes arrive."""
    data, ckpt = _paths(out_dir)
    s = table_stream(spark, folder, CATALOG_SCHEMA, file_glob, max_files)
    products = s.select(F.col("name").alias("product_name"), "price", F.col("sku").alias("product_id"),
                        classify_keywords("breadcrumb").alias("product_category"), "scraped_at")
    run_to_end(append_to_files(products, data, ckpt))
    return spark.read.parquet(data)


def run_markdown_orders(spark: SparkSession, folder: str, out_dir: str, file_glob: str = "*.parquet",
                        max_files: int | None = None, cfg: OrderConfig = CFG) -> DataFrame:
    """Append order lines with the seasonal markdown applied."""
    data, ckpt = _paths(out_dir)
    s = table_stream(spark, folder, ORDER_SCHEMA, file_glob, max_files)
    marked = s.withColumn("price", seasonal_adjust(F.col("price"), F.col("datetime"), cfg.markdown_months,
                                                   cfg.markdown_factor))
    run_to_end(append_to_files(marked, data, ckpt))
    return spark.read.parquet(data)


SEEN_SCHEMA = T.StructType([
    T.StructField("_row_hash", T.LongType(), False),
    T.StructField("_row_hash2", T.LongType(), False),
    T.StructField("seen", T.LongType(), False),
    T.StructField("batch", T.LongType(), False),
])


def run_inject_faults(spark: SparkSession, folder: str, out_dir: str, file_glob: str = "*.parquet",
                      max_files: int | None = None, cfg: OrderConfig = CFG) -> DataFrame:
    """Append order lines with planted faults, drawn as by ``inject_order_faults``.

    A line's draws depend on its own values and its copy number among identical lines,
    never on batch boundaries or arrival order: each batch stores how many copies of each
    line it had, and later batches number their own copies after those. So any
    split of the stream gives the same rows, and a heavily repeated line gets independent
    draws for each copy. Each batch writes its own folders of lines and counts, so a
    replay rewrites exactly what the interrupted attempt wrote."""
    out_dir = out_dir.rstrip("/")
    data, ckpt = f"{out_dir}/data", f"{out_dir}/_checkpoint"
    seen = f"{out_dir}/copies"
    s = table_stream(spark, folder, ORDER_SCHEMA, file_glob, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = index_copies(batch, list(ORDER_COLUMNS)).persist()
        keyed.groupBy(ROW_HASH, ROW_HASH2).agg(F.count(F.lit(1)).alias("seen")).write.mode("overwrite").parquet(f"{seen}/batch={batch_id}")
        before = (read_or_empty(spark, seen, SEEN_SCHEMA).where(F.col("batch") < batch_id)
                  .groupBy(ROW_HASH, ROW_HASH2).agg(F.sum("seen").alias("seen")))
        numbered = (keyed.join(before, [ROW_HASH, ROW_HASH2], "left")
                         .withColumn(COPY, F.col(COPY) + F.coalesce(F.col("seen"), F.lit(0))))
        dirty = inject_faults(numbered, cfg.fault_fraction, cfg.fault_probability, cfg.seed, "stream.faults",
                              row_key_columns(), cfg.fault_qty_low, cfg.fault_qty_high)
        dirty.select(*ORDER_COLUMNS).write.mode("overwrite").parquet(f"{data}/batch={batch_id}")
        keyed.unpersist()

    run_to_end(write_each_batch(s, handle, ckpt))
    return read_or_empty(spark, data, ORDER_SCHEMA)


def run_latest_catalog(spark: SparkSession, folder: str, out_dir: str, file_glob: str = "*.parquet",
                       max_files: int | None = None) -> DataFrame:
    """The latest scrape of each SKU; late arrivals never replace newer rows."""
    data, ckpt = _paths(out_dir)
    s = table_stream(spark, folder, CATALOG_SCHEMA, file_glob, max_files).where(F.col("sku").isNotNull())
    run_to_end(write_each_batch(s, write_reduced(data, latest_per_sku), ckpt))
    return store_table(latest_per_sku(read_or_empty(spark, data, CATALOG_SCHEMA)), _table(out_dir))


def run_dedup_orders(spark: SparkSession, folder: str, out_dir: str, file_glob: str = "*.parquet",
                     max_files: int | None = None) -> DataFrame:
    """One line per ``order_id``, the version with the fewest planted faults (then the first
    in column order). No watermark: late rows count too."""
    data, ckpt = _paths(out_dir)
    s = table_stream(spark, folder, ORDER_SCHEMA, file_glob, max_files)

    def best(rows: DataFrame) -> DataFrame:
        ranked = rows.withColumn("_faults", fault_count(fault_flags()))
        return keep_best_per_key(ranked, "order_id", ["_faults"]).drop("_faults")

    run_to_end(write_each_batch(s, write_reduced(data, best), ckpt))
    return store_table(best(read_or_empty(spark, data, ORDER_SCHEMA)), _table(out_dir))


def run_quarantine_orders(spark: SparkSession, folder: str, out_dir: str, file_glob: str = "*.parquet",
                          max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Route each arriving line to the clean sink or, with its reasons, to the quarantine
    sink. Each batch writes its own folder in both sinks, so a replay overwrites exactly
    what the interrupted attempt wrote."""
    out_dir = out_dir.rstrip("/")
    clean_path, bad_path, ckpt = f"{out_dir}/clean", f"{out_dir}/quarantine", f"{out_dir}/_checkpoint"
    s = table_stream(spark, folder, ORDER_SCHEMA, file_glob, max_files)

    def route(batch: DataFrame, batch_id: int) -> None:
        flags = fault_flags()
        tagged = batch.withColumn("_faults", fault_count(flags)).persist()
        tagged.where(F.col("_faults") == 0).drop("_faults").write.mode("overwrite").parquet(
            f"{clean_path}/batch={batch_id}")
        (tagged.where(F.col("_faults") > 0).drop("_faults").withColumn("reasons", fault_reasons(flags))
               .write.mode("overwrite").parquet(f"{bad_path}/batch={batch_id}"))
        tagged.unpersist()

    run_to_end(write_each_batch(s, route, ckpt))
    empty_bad = T.StructType([*ORDER_SCHEMA.fields, T.StructField("reasons", T.ArrayType(T.StringType()), True)])

    return read_or_empty(spark, clean_path, ORDER_SCHEMA), read_or_empty(spark, bad_path, empty_bad)


DAILY_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType(), True),
    T.StructField("orders", T.LongType(), True),
    T.StructField("failed", T.LongType(), True),
])


def run_daily_order_counts(spark: SparkSession, folder: str, out_dir: str, file_glob: str = "*.parquet",
                           max_files: int | None = None) -> DataFrame:
    """Orders and failed payments per calendar day. Each batch adds its own counts, so late
    rows count too."""
    data, ckpt = _paths(out_dir)
    s = table_stream(spark, folder, ORDER_SCHEMA, file_glob, max_files)

    def count(rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.to_date("datetime").alias("order_date")).agg(
            F.count(F.lit(1)).alias("orders"), F.count_if(F.col("payment_txn_success") == "N").alias("failed"))

    run_to_end(write_each_batch(s, write_reduced(data, count), ckpt))
    daily = read_or_empty(spark, data, DAILY_SCHEMA).groupBy("order_date").agg(F.sum("orders").alias("orders"), F.sum("failed").alias("failed"))
    return store_table(daily, _table(out_dir))


LATE_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType(), True),
    T.StructField("datetime", T.TimestampNTZType(), True),
    T.StructField("latest_before", T.TimestampNTZType(), True),
    T.StructField("lag_seconds", T.LongType(), True),
    T.StructField("late", T.BooleanType(), True),
])
LATEST_SCHEMA = T.StructType([
    T.StructField("last_id", T.LongType(), True),
    T.StructField("at_last", T.TimestampNTZType(), True),
    T.StructField("below_last", T.TimestampNTZType(), True),
    T.StructField("batch", T.LongType(), False),
])


def run_late_row_alerts(spark: SparkSession, folder: str, out_dir: str, file_glob: str = "*.parquet",
                        max_files: int | None = None, allowance_seconds: int = 86_400) -> DataFrame:
    """Every arriving order line with the latest time among smaller order ids, its lag behind
    that time and whether the lag exceeds the allowance.

    Files arrive in order of ids. Each batch also stores one row for later batches: its last
    id with that id's latest time, and the latest time below it. An id may span two batches."""
    out_dir = out_dir.rstrip("/")
    data, latest, ckpt = f"{out_dir}/data", f"{out_dir}/latest", f"{out_dir}/_checkpoint"
    s = table_stream(spark, folder, ORDER_SCHEMA, file_glob, max_files).select("order_id", "datetime")

    def flag(batch: DataFrame, batch_id: int) -> None:
        ids = materialize(times_before(batch), spark, "times_before")
        last = F.max(F.struct("order_id", "max_dt", "latest_before"))
        (ids.agg(last.alias("r")).where("r IS NOT NULL")
            .select(F.col("r.order_id").alias("last_id"), F.col("r.max_dt").alias("at_last"), F.col("r.latest_before").alias("below_last"))
            .write.mode("overwrite").parquet(f"{latest}/batch={batch_id}"))
        # One row for all earlier batches.
        earlier = read_or_empty(spark, latest, LATEST_SCHEMA).where(F.col("batch") < batch_id)
        earlier = earlier.groupBy("last_id").agg(F.max("at_last").alias("at_last"), F.max("below_last").alias("below_last"))
        newest = earlier.orderBy(F.desc("last_id")).first()
        before = F.col("latest_before")
        if newest:
            below = earlier.agg(F.max(F.greatest("below_last", F.when(F.col("last_id") < newest.last_id, F.col("at_last"))))).first()[0]
            below, at_last = (F.lit(t).cast("timestamp_ntz") for t in (below, newest.at_last))
            before = F.greatest(before, below, F.when(F.col("order_id") > newest.last_id, at_last))
        lag = F.coalesce(F.greatest(F.timestamp_diff("SECOND", F.col("datetime"), F.col("latest_before")), F.lit(0)), F.lit(0))
        late = F.coalesce(F.col("latest_before") > F.col("datetime") + F.make_dt_interval(secs=F.lit(allowance_seconds)), F.lit(False))
        rows = batch.join(ids.select("order_id", before.alias("latest_before")), "order_id", "left")
        rows.withColumns({"lag_seconds": lag, "late": late}).write.mode("overwrite").parquet(f"{data}/batch={batch_id}")

    run_to_end(write_each_batch(s, flag, ckpt))
    return read_or_empty(spark, data, LATE_SCHEMA)


# Wrappers reading one of the shop's tables from its folder as the stream.

def stream_classify_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_classify_catalog(spark, base_dir, scratch_path(spark, "stream_products"), "catalog_scrape.parquet")


def stream_latest_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_latest_catalog(spark, base_dir, scratch_path(spark, "stream_latest_catalog"), "catalog_scrape.parquet")


def stream_markdown_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_markdown_orders(spark, base_dir, scratch_path(spark, "stream_markdown"), "order_export.parquet")


def stream_inject_faults(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_inject_faults(spark, base_dir, scratch_path(spark, "stream_faults"), "order_export.parquet")


def stream_dedup_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_dedup_orders(spark, base_dir, scratch_path(spark, "stream_dedup"), "order_export.parquet")


def stream_quarantine_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    clean, _ = run_quarantine_orders(spark, base_dir, scratch_path(spark, "stream_quarantine"),
                                     "order_export.parquet")
    return clean


def stream_daily_order_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_daily_order_counts(spark, base_dir, scratch_path(spark, "stream_daily"), "order_export.parquet")


def stream_late_row_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_late_row_alerts(spark, base_dir, scratch_path(spark, "stream_late"), "order_export.parquet")


# Final sink contents in DuckDB SQL, over the tables as views: each stream ends equal to
# the batch result over the whole table.
STREAM_CLASSIFY_CATALOG_SQL = f"""
SELECT name AS product_name, price, sku AS product_id, {taxonomy_case_sql("breadcrumb")} AS product_category,
       scraped_at
FROM catalog_scrape"""

STREAM_MARKDOWN_ORDERS_SQL = MARKDOWN_Q4_PRICES_SQL

STREAM_DEDUP_ORDERS_SQL = DEDUP_ORDER_EXPORT_SQL

STREAM_QUARANTINE_ORDERS_SQL = QUARANTINE_FAULTY_ORDERS_SQL

STREAM_DAILY_ORDER_COUNTS_SQL = """
SELECT CAST(datetime AS DATE) AS order_date, count(*) AS orders,
       count(*) FILTER (WHERE payment_txn_success = 'N') AS failed
FROM order_export GROUP BY 1"""


STREAM_LATE_ROW_ALERTS_SQL = """
WITH ids AS (SELECT order_id, max(datetime) AS t FROM order_export GROUP BY order_id),
b AS (SELECT order_id, max(t) OVER (ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before FROM ids)
SELECT o.order_id, o.datetime, b.latest_before,
       CASE WHEN b.latest_before > o.datetime THEN date_sub('second', o.datetime, b.latest_before) ELSE 0 END AS lag_seconds,
       coalesce(b.latest_before > o.datetime + INTERVAL 1 DAY, false) AS late
FROM order_export o LEFT JOIN b ON o.order_id = b.order_id"""
