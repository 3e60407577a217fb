"""Keyed sampling: Bernoulli, capped-rate, exact-n and Poisson resampling.

Each row's fate depends only on the seed, the stream name and the row's key, so a sample
is the same however the input is split and survives recomputation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.functions.draws import poisson_count, uniform
from kibble.operators.keys import dense_ids


def sample_fraction(df: DataFrame, fraction: float, seed: int, stream: str, keys: Sequence[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.where(uniform(seed, stream, *keys) < F.lit(float(fraction)))


def _smallest_draws(df: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
    """The ``n`` rows of ``df`` with the smallest ``_u`` (ties broken by ``keys``)."""
    order = [F.col("_u").asc(), *[F.col(k).asc_nulls_first() for k in keys]]
    return dense_ids(df, order, "_rank").where(F.col("_rank") < n).drop("_rank")


def sample_n(df: DataFrame, n: int, seed: int, stream: str, keys: Sequence[str]) -> DataFrame:
    """Sample at rate ``n / count`` without replacement and cap the sample at ``n`` rows.

    The row count enters as a scalar subquery, so the plan stays lazy. Fewer than ``n``
    input rows return every row; an empty input returns nothing.
    """
    if n <= 0:
        return df.limit(0)
    total = df.select(F.count(F.lit(1))).scalar()
    x = df.withColumn("_u", uniform(seed, stream, *keys))
    kept = x.where(F.col("_u") < F.try_divide(F.lit(float(n)), total))
    return _smallest_draws(kept, n, keys).drop("_u")


def sample_exact_n(df: DataFrame, n: int, seed: int, stream: str, keys: Sequence[str]) -> DataFrame:
    """Exactly ``min(n, count)`` rows, each row equally likely: the rows with the smallest
    keyed draws. Candidates are drawn in rounds of growing rate until
    there are at least ``n`` of them, and only the candidates are ranked."""
    if n <= 0:
        return df.limit(0)
    x = df.withColumn("_u", uniform(seed, stream, *keys))
    total = df.count()
    if total <= n:
        return df
    rate = min(1.0, (n + 6.0 * math.sqrt(n) + 10.0) / total)
    while True:
        candidates = x.where(F.col("_u") < F.lit(rate))
        if rate >= 1.0 or candidates.count() >= n:
            break
        rate = min(1.0, rate * 1.25 + 8.0 * math.sqrt(n) / total)
    return _smallest_draws(candidates, n, keys).drop("_u")


def resample_poisson(df: DataFrame, rate: float, seed: int, stream: str, keys: Sequence[str],
                     copy_col: str = "copy") -> DataFrame:
    """Each row appears Poisson(``rate``) times, numbered by ``copy_col`` 0..k-1.

    Rows drawn zero times vanish. The copy number extends the row key for later draws.
    """
    k = poisson_count(seed, stream, rate, *keys)
    x = df.withColumn("_k", k).where(F.col("_k") > 0)
    return x.withColumn(copy_col, F.explode(F.sequence(F.lit(0), F.col("_k") - 1))).drop("_k")
