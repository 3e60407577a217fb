"""Numbering changes of state along time, also where one key has very many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kibble.session import materialize


def number_versions(rows: DataFrame, key: str, order: str, state: str, partitions: int | None = None) -> DataFrame:
    """``rows`` with ``version``: 1 for the first row of a ``key``, and one more whenever ``state`` (never NULL, as
    a struct is) differs from that of the row before. ``key`` and ``order`` identify a row.

    Rows are dealt out by ranges of key and order, so a key with a third of all rows spreads over many tasks.
    Each range compares neighbours and counts changes by itself. What it needs to know of the ranges before,
    their last row and how often its key had changed, lies in a table with one row per range."""
    by = [F.col(key), F.col(order)]
    ranged = rows.repartitionByRange(partitions, *by) if partitions else rows.repartitionByRange(*by)
    # Written once, since the bounds of the ranges come from a sample.
    ranged = materialize(ranged.sortWithinPartitions(*by).withColumn("_range", F.spark_partition_id()), rows.sparkSession, "ranges")
    ranges = Window.orderBy("_range")
    last = ranged.groupBy("_range").agg(F.max(F.struct(key, order, state)).alias("_end")).select("_range", F.lag("_end").over(ranges).alias("_before"))
    here = F.lag(F.struct(key, order, state)).over(Window.partitionBy("_range").orderBy(*by))
    x = ranged.join(F.broadcast(last), "_range").withColumn("_before", F.coalesce(here, "_before"))
    same = F.col(f"_before.{key}").eqNullSafe(F.col(key)) & F.col(f"_before.{state}").eqNullSafe(F.col(state))
    x = x.withColumn("_changes", F.sum((~same).cast("int")).over(Window.partitionBy("_range", key).orderBy(order))).drop("_before")

    ends = x.groupBy("_range").agg(F.min(key).alias("_first"), F.max(F.struct(key, order, "_changes")).alias("_end"))
    so_far = F.sum("_end._changes").over(Window.partitionBy(f"_end.{key}").orderBy("_range"))
    ends = ends.withColumn("_reached", F.struct(F.col(f"_end.{key}").alias("key"), so_far.alias("changes")))
    carried = ends.select("_range", "_first", F.lag("_reached").over(ranges).alias("_reached"))
    goes_on = (F.col(key) == F.col("_first")) & (F.col("_reached.key") == F.col(key))
    version = F.col("_changes") + F.when(goes_on, F.col("_reached.changes")).otherwise(0)
    return x.join(F.broadcast(carried), "_range").withColumn("version", version.cast("int")).select(*rows.columns, "version")
