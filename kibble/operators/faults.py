"""Planting, detecting, quarantining, repairing and deduplicating dirty order rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.config import COUNTRIES
from kibble.functions.draws import uniform, uniform_int
from kibble.functions.faults import canonical_country, fault_count, fault_flags, fault_reasons
from kibble.session import materialize

# Repeated keys that are sent to every task.
MOST_REPEATED = 1 << 21


def inject_faults(df: DataFrame, fraction: float, probability: float, seed: int, stream: str,
                  keys: Sequence[str], qty_low: int = 0, qty_high: int = 99) -> DataFrame:
    """In a keyed ``fraction`` sample, apply four independent faults, each with
    ``probability``: lower-case country, quantity redrawn in ``[qty_low, qty_high]``, blank
    category, blank payment type. One projection; no row is added, dropped or merged."""
    sampled = uniform(seed, f"{stream}.sample", *keys) < F.lit(float(fraction))

    def hit(name: str):
        return sampled & (uniform(seed, f"{stream}.{name}", *keys) < F.lit(float(probability)))

    new_qty = uniform_int(uniform(seed, f"{stream}.qty_value", *keys), qty_low, qty_high)
    replaced = {
        "country": F.when(hit("country"), F.lower(F.col("country"))).otherwise(F.col("country")),
        "qty": F.when(hit("qty"), new_qty).otherwise(F.col("qty")).cast("long"),
        "product_category": F.when(hit("category"), F.lit("")).otherwise(F.col("product_category")),
        "payment_type": F.when(hit("payment"), F.lit("")).otherwise(F.col("payment_type")),
    }
    return df.withColumns(replaced)


def detect_faults(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Add the four fault flags and ``fault_count``."""
    flags = fault_flags()
    out = df.withColumns({
        "country_fault": flags["country"], "qty_fault": flags["qty"],
        "category_fault": flags["category"], "payment_fault": flags["payment"],
    }).withColumn("fault_count", fault_count(flags))
    if keep is not None:
        out = out.select(*keep, "country_fault", "qty_fault", "category_fault", "payment_fault",
                         "fault_count")
    return out


def split_faulty(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, faulty rows with a ``reasons`` array)."""
    flags = fault_flags()
    tagged = df.withColumn("_faults", fault_count(flags))
    clean = tagged.where(F.col("_faults") == 0).drop("_faults")
    faulty = tagged.where(F.col("_faults") > 0).drop("_faults").withColumn("reasons", fault_reasons(flags))
    return clean, faulty


def repair_faults(orders: DataFrame, categories: DataFrame) -> DataFrame:
    """Restore country spelling; blank category from ``categories`` (``product_id``,
    ``repaired_category``), NULL when unknown; qty outside 1-5 and blank payment type
    become NULL. Row count and order of columns are kept.

    Only lines with a blank category are joined, so the many lines of a popular product stay apart."""
    cols = orders.columns
    blank = F.coalesce(F.col("product_category") == F.lit(""), F.lit(False))
    found = orders.where(blank).join(categories, "product_id", "left").withColumn("product_category", F.col("repaired_category"))
    x = orders.where(~blank).unionByName(found.select(*cols))
    fixed = {
        "country": canonical_country(F.col("country"), COUNTRIES),
        "qty": F.when((F.col("qty") < 1) | (F.col("qty") > 5), F.lit(None).cast("long")).otherwise(F.col("qty")),
        "payment_type": F.when(F.col("payment_type") == F.lit(""), F.lit(None).cast("string"))
                         .otherwise(F.col("payment_type")),
    }
    return x.withColumns(fixed).select(*cols)


def keep_best_per_key(df: DataFrame, key: str, rank_cols: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the smallest ``(rank_cols..., all columns in
    order)``, NULL before any value. Uses ``min`` over a struct, a partial aggregate that
    combines map-side, so one hot key never gathers its rows in one task."""
    cols = df.columns
    others = [c for c in cols if c != key]
    packed = F.struct(*[F.col(c).alias(f"_r{i}") for i, c in enumerate(rank_cols)],
                      *[F.col(c) for c in cols])
    best = df.groupBy(key).agg(F.min(packed).alias("_best"))
    return best.select(F.col(key), *[F.col(f"_best.{c}").alias(c) for c in others]).select(*cols)


def dedup_by_fewest_faults(df: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per ``key``, preferring fewest planted faults, then the first row in column
    order.

    The keys that repeat are found first. While they are at most ``MOST_REPEATED``, every task
    knows them, and rows whose key occurs once stay where they are."""
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key)
    repeated = materialize(repeated, df.sparkSession, "repeated_keys")
    best = lambda rows: keep_best_per_key(rows.withColumn("_faults", fault_count(fault_flags())), key, ["_faults"]).drop("_faults")
    if repeated.count() > MOST_REPEATED:
        return best(df)
    once = df.where(F.col(key).isNotNull()).join(F.broadcast(repeated), key, "left_anti").select(df.columns)
    again = df.join(F.broadcast(repeated), key, "left_semi").select(df.columns)
    return once.unionByName(best(again.unionByName(df.where(F.col(key).isNull()))))
