"""Random assignment of attributes, dimension rows and products to rows.

All draws are keyed (see ``kibble.functions.draws``); callers name the key columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibble.config import ALL_POOL, POOL_CATEGORIES, AffinityRule
from kibble.functions.draws import uniform, uniform_int, weighted_index, weighted_label
from kibble.functions.timeparts import is_weekday, midnight, ntz, plus_seconds
from kibble.operators.keys import dense_ids
from kibble.session import materialize



def assign_dimension(
    df: DataFrame,
    dim: DataFrame,
    seed: int,
    stream: str,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Give every row of ``df`` one row of ``dim``, uniformly and with replacement, and add
    that row's ``columns``. ``dim`` is numbered densely (by all its columns, a total order
    up to identical rows) and each row of ``df`` joins on ``floor(u * size)``.

    Whether the join broadcasts is left to Spark, which knows the sizes.
    """
    order = [F.col(c).asc_nulls_first() for c in dim.columns]
    indexed = dense_ids(dim, order, "_dim_idx").select("_dim_idx", *columns)
    size = dim.select(F.count(F.lit(1))).scalar()
    pick = F.floor(uniform(seed, stream, *keys) * size).cast("long")
    left = df.withColumn("_dim_idx", pick)
    return left.join(indexed, "_dim_idx", "left").drop("_dim_idx")


def random_timestamp(df: DataFrame, out: str, start: datetime, end: datetime, seed: int, stream: str,
                     keys: Sequence[str]) -> DataFrame:
    """A uniform zone-free instant in ``[start, end)``, in whole seconds."""
    span = int((end - start).total_seconds())
    secs = F.floor(uniform(seed, stream, *keys) * F.lit(span))
    return df.withColumn(out, plus_seconds(ntz(start), secs))


def shaped_time_of_day(ts: Column, weekday_weights: Sequence[float], weekend_weights: Sequence[float],
                       seed: int, stream: str, keys: Sequence[str]) -> Column:
    """Same date as ``ts``; hour drawn from the weekday or weekend weights, then minute and
    second uniform. Monday to Friday use ``weekday_weights``."""
    u_hour = uniform(seed, f"{stream}.hour", *keys)
    u_sec = uniform(seed, f"{stream}.second", *keys)
    hour = F.when(is_weekday(ts), weighted_index(u_hour, weekday_weights)).otherwise(
        weighted_index(u_hour, weekend_weights))
    secs = hour.cast("long") * 3600 + F.floor(u_sec * 3600)
    return plus_seconds(midnight(ts), secs)


def shape_time_of_day(df: DataFrame, ts_col: str, out: str, weekday_weights: Sequence[float],
                      weekend_weights: Sequence[float], seed: int, stream: str,
                      keys: Sequence[str]) -> DataFrame:
    """Redraw the time of day of ``ts_col`` into ``out``, keeping the date."""
    return df.withColumn(out, shaped_time_of_day(F.col(ts_col), weekday_weights, weekend_weights,
                                                 seed, stream, keys))


def random_int(df: DataFrame, out: str, lo: int, hi: int, seed: int, stream: str,
               keys: Sequence[str]) -> DataFrame:
    """A uniform integer in ``[lo, hi]``."""
    return df.withColumn(out, uniform_int(uniform(seed, stream, *keys), lo, hi))


def weighted_choice(df: DataFrame, out: str, weights: Sequence[tuple[str, float]], seed: int,
                    stream: str, keys: Sequence[str]) -> DataFrame:
    """A label drawn from ``weights`` (label, weight)."""
    return df.withColumn(out, weighted_label(uniform(seed, stream, *keys), weights))


def random_outcome(df: DataFrame, p_fail: float, reasons: Sequence[str], seed: int, stream: str,
                   keys: Sequence[str], success_col: str = "payment_txn_success",
                   reason_col: str = "failure_reason") -> DataFrame:
    """``'N'`` with probability ``p_fail`` and then one of ``reasons`` equally likely;
    otherwise ``'Y'`` and an empty reason."""
    failed = uniform(seed, f"{stream}.fail", *keys) < F.lit(float(p_fail))
    which = F.floor(uniform(seed, f"{stream}.reason", *keys) * len(reasons)).cast("int")
    reason = F.element_at(F.array(*[F.lit(r) for r in reasons]), which + 1)
    return (df.withColumn(success_col, F.when(failed, F.lit("N")).otherwise(F.lit("Y")))
              .withColumn(reason_col, F.when(failed, reason).otherwise(F.lit(""))))


def product_pools(products: DataFrame, sku_col: str = "product_id", category_col: str = "product_category",
                  pools: Sequence[tuple[str, Sequence[str]]] = POOL_CATEGORIES) -> DataFrame:
    """Distinct SKUs of the whole catalog (pool ``all``) and of each category pool.

    Output: ``pool``, ``product_id``, ``pool_index`` (0..size-1 within the pool, by SKU) and
    ``pool_size``. A SKU joins a pool if any of its rows qualifies; NULL SKUs are left out.
    Memberships are ranked together by range partitioning, so a pool as large as the catalog is
    spread over many tasks.
    """
    cat = F.col(category_col)
    tags = [F.lit(ALL_POOL)] + [F.when(cat.isin(*cats), F.lit(name)) for name, cats in pools]
    members = (
        products.where(F.col(sku_col).isNotNull())
                .select(F.col(sku_col).alias("product_id"), F.explode(F.array(*tags)).alias("pool"))
                .where(F.col("pool").isNotNull())
                .distinct())
    ranked = dense_ids(members, [F.col("pool"), F.col("product_id")], "_gid")
    bounds = ranked.groupBy("pool").agg(F.min("_gid").alias("_start"), F.count(F.lit(1)).alias("pool_size"))
    return (ranked.join(F.broadcast(bounds), "pool")
                  .select("pool", "product_id", (F.col("_gid") - F.col("_start")).alias("pool_index"),
                          "pool_size"))


def pool_sizes(pools: DataFrame) -> dict[str, int]:
    """Size of each pool: one number per pool, fetched to the driver."""
    return {r["pool"]: int(r["size"]) for r in pools.groupBy("pool").agg(F.max("pool_size").alias("size")).collect()}


def assign_by_affinity(df: DataFrame, pools: DataFrame, rules: Sequence[AffinityRule], seed: int,
                       stream: str, keys: Sequence[str], country_col: str = "country",
                       sizes: dict[str, int] | None = None) -> DataFrame:
    """Choose a pool by the ordered ``rules`` (first that fires wins; an empty pool falls
    through), else the whole catalog; then a SKU of that pool uniformly. Adds ``pool`` and
    ``product_id``.

    The pool sizes (one number per pool, see ``pool_sizes``) are literals; SKUs are found by an equi-join
    on ``(pool, index)``, which spreads evenly since indexes are uniform within each pool.
    """
    # One row per pool: a handful of numbers, fetched once (or passed in) and used as literals.
    if sizes is None:
        sizes = pool_sizes(pools)

    def size_of(name: str) -> Column:
        return F.lit(int(sizes.get(name, 0)))

    chosen: Column = F.lit(ALL_POOL)
    for i, rule in reversed(list(enumerate(rules))):
        fires = uniform(seed, f"{stream}.rule{i}", *keys) < F.lit(float(rule.probability))
        if rule.country is not None:
            fires = fires & F.coalesce(F.col(country_col) == F.lit(rule.country), F.lit(False))
        fires = fires & (size_of(rule.pool) > 0)
        chosen = F.when(fires, F.lit(rule.pool)).otherwise(chosen)
    x = df.withColumn("pool", chosen)
    pool_size = F.lit(0)
    for name in {r.pool for r in rules} | {ALL_POOL}:
        pool_size = F.when(F.col("pool") == F.lit(name), size_of(name)).otherwise(pool_size)
    x = x.withColumn("_pool_index", F.floor(uniform(seed, f"{stream}.pick", *keys) * pool_size).cast("long"))
    right = pools.select("pool", F.col("pool_index").alias("_pool_index"), "product_id")
    return x.join(right, ["pool", "_pool_index"], "left").drop("_pool_index")


