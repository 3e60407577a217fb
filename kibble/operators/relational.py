"""Projections, filters, joins, sorts, top-k, set operations and counts.

All of these are single DataFrame transformations that Catalyst optimises as usual:
filters and projections reach the Parquet scan, small sides of joins are broadcast by the
planner when their estimated size is under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F




def conform_columns(
    df: DataFrame,
    mapping: Mapping[str, str | Column],
    casts: Mapping[str, str] | None = None,
    constants: Mapping[str, object] | None = None,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """One projection: ``mapping`` gives output name -> source column (or expression),
    ``casts`` output name -> type (``try_cast``, so bad values become NULL), ``constants``
    output name -> literal. ``order`` fixes the output column order."""
    casts = dict(casts or {})
    exprs: dict[str, Column] = {}
    for out, src in mapping.items():
        c = F.col(src) if isinstance(src, str) else src
        if out in casts:
            c = c.try_cast(casts[out])
        exprs[out] = c.alias(out)
    for out, value in (constants or {}).items():
        c = F.lit(value)
        if out in casts:
            c = c.cast(casts[out])
        exprs[out] = c.alias(out)
    names = list(order) if order else list(exprs)
    return df.select(*[exprs[n] for n in names])


def filter_in(df: DataFrame, col: str, values: Sequence[object]) -> DataFrame:
    """Rows whose ``col`` equals one of ``values`` exactly; NULL is dropped."""
    return df.where(F.col(col).isin(*values))


def filter_prefix(df: DataFrame, col: str, prefixes: Sequence[str]) -> DataFrame:
    """Rows whose ``col`` starts with one of ``prefixes`` (case-sensitive); NULL is dropped."""
    if prefixes and all(len(p) == 1 for p in prefixes):
        return df.where(F.substring(F.col(col), 1, 1).isin(*prefixes))
    cond = reduce(lambda a, b: a | b, [F.col(col).startswith(p) for p in prefixes], F.lit(False))
    return df.where(cond)


def filter_until(df: DataFrame, ts_col: str, end: Column) -> DataFrame:
    """Rows at or before the inclusive cut-off ``end``."""
    return df.where(F.col(ts_col) <= end)


def lookup_join(df: DataFrame, dim: DataFrame, left_key: str, right_key: str,
                columns: Mapping[str, str]) -> DataFrame:
    """Left equi-join adding ``columns`` (output name -> dim column); unmatched rows keep
    NULLs, and a key present k times in ``dim`` yields k rows. The planner picks broadcast
    or sort-merge from the dimension's size."""
    right = dim.select(F.col(right_key).alias("_lk"), *[F.col(s).alias(o) for o, s in columns.items()])
    return df.join(right, F.col(left_key) == F.col("_lk"), "left").drop("_lk")


def row_count(df: DataFrame, label: str | None = None) -> DataFrame:
    """Row count as a one-row DataFrame (optionally tagged with ``label``)."""
    out = df.agg(F.count(F.lit(1)).alias("row_count"))
    if label is not None:
        out = out.select(F.lit(label).alias("table_name"), "row_count")
    return out


def sort_rows(df: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Global sort (range partitioning, then a sort inside each partition)."""
    return df.orderBy(*by)


def top_k(df: DataFrame, by: str, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``by`` (NULL below every value); ties at the cut are
    resolved by ``tie_break`` ascending."""
    keys = [F.col(by).desc_nulls_last(), *[F.col(t).asc_nulls_first() for t in tie_break]]
    return df.orderBy(*keys).limit(k)


def union_all(*dfs: DataFrame, by_name: bool = True) -> DataFrame:
    """Concatenate, keeping duplicates; columns matched by name or by position."""
    if by_name:
        return reduce(lambda a, b: a.unionByName(b), dfs)
    return reduce(lambda a, b: a.union(b), dfs)


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` equal to no row of ``right`` (NULL equals NULL).

    Both sides are made distinct first, which combines repeated rows map-side, so the
    anti join never sees a large group of identical rows."""
    return left.distinct().subtract(right.distinct())
