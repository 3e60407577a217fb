"""Row expansion for repeat orders, and detection of fortnightly repeat chains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibble.functions.timeparts import plus_days

_DAY_SECONDS = 86_400


def expand_recurrence(df: DataFrame, ts_col: str, every_days: int, repeats: int, end: Column | None,
                      occurrence_col: str = "occurrence") -> DataFrame:
    """Each row plus ``repeats`` copies ``every_days`` apart (calendar days, time of day
    kept), numbered 0..repeats in ``occurrence_col``. Copies after the inclusive ``end``
    are dropped when ``end`` is given. The occurrence extends the row key."""
    x = df.withColumn(occurrence_col, F.explode(F.sequence(F.lit(0), F.lit(int(repeats)))))
    x = x.withColumn(ts_col, plus_days(F.col(ts_col), F.col(occurrence_col) * int(every_days)))
    return x if end is None else x.where(F.col(ts_col) <= end)


def expand_until(df: DataFrame, ts_col: str, every_days: int, end: Column,
                 occurrence_col: str = "occurrence") -> DataFrame:
    """Repeat each row every ``every_days`` days while the instant stays at or before
    ``end``; a row already after ``end`` yields nothing. Row count per input row is
    ``floor((end - ts) / period) + 1``."""
    period = int(every_days) * _DAY_SECONDS * 1_000_000
    diff = F.timestamp_diff("MICROSECOND", F.col(ts_col), end)
    n = F.when(diff >= 0, F.floor(diff / F.lit(period)) + 1).otherwise(F.lit(0)).cast("int")
    x = df.withColumn("_n", n).where(F.col("_n") > 0)
    x = x.withColumn(occurrence_col, F.explode(F.sequence(F.lit(0), F.col("_n") - 1))).drop("_n")
    return x.withColumn(ts_col, plus_days(F.col(ts_col), F.col(occurrence_col) * int(every_days)))


def repeat_chains(df: DataFrame, group_cols: list[str], date_col: str, every_days: int,
                  min_length: int = 2) -> DataFrame:
    """Maximal runs of distinct dates ``d, d+p, d+2p, ...`` per group (period ``p`` days).

    A date belongs to the chain started at the earliest date of its run. Dates are first
    made distinct per group; a run is found by numbering the dates of each residue class
    ``date mod p`` and comparing with the date's step count (gaps-and-islands), so the
    window is partitioned by group and residue, never global.
    """
    d = df.select(*group_cols, F.col(date_col).alias("_d")).where(F.col("_d").isNotNull()).distinct()
    step = F.floor(F.datediff(F.col("_d"), F.lit("1970-01-01").cast("date")) / F.lit(every_days))
    residue = F.pmod(F.datediff(F.col("_d"), F.lit("1970-01-01").cast("date")), F.lit(every_days))
    d = d.withColumn("_step", step.cast("long")).withColumn("_res", residue)
    w = Window.partitionBy(*group_cols, "_res").orderBy("_step")
    d = d.withColumn("_island", F.col("_step") - F.row_number().over(w))
    chains = (d.groupBy(*group_cols, "_res", "_island")
               .agg(F.min("_d").alias("first_date"), F.max("_d").alias("last_date"),
                    F.count(F.lit(1)).cast("int").alias("orders")))
    return chains.where(F.col("orders") >= min_length).drop("_res", "_island")
