"""Steady reorder intervals, found without being told any."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.sources.tables import read_table

LEAST_DATES = 3


def schedules(days: list[int], least: int = LEAST_DATES) -> list[tuple[int, int, int]]:
    """All series (first day, interval, number of days) of at least ``least`` of the given days, each
    ``interval`` after the one before, that can't go on at either end. A series is left out if
    its days also belong to one with a shorter interval."""
    held, found = set(days), []
    days = sorted(held)
    for i, first in enumerate(days):
        for second in days[i + 1 :]:
            step = second - first
            if first + (least - 1) * step > days[-1]:
                break
            if first - step in held:
                continue
            last = second
            while last + step in held:
                last += step
            if last - first < (least - 1) * step:
                continue
            finer = (s for s in range(1, step // 2 + 1) if step % s == 0 and first + s in held)
            if not any(all(day in held for day in range(first, last, s)) for s in finer):
                found.append((first, step, (last - first) // step + 1))
    return found


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = [], []
        for row, days in enumerate(batch.column("days").to_pylist()):
            series = schedules(days)
            rows += [row] * len(series)
            found += series
        first, step, count = zip(*found) if found else ((), (), ())
        kept = [batch.column(name).take(pa.array(rows, pa.int64())) for name in ("customer_id", "product_id")]
        yield pa.record_batch([*kept, *[pa.array(c, pa.int32()) for c in (first, step, count)]], ["customer_id", "product_id", "first", "period_days", "orders"])


def find_reorder_schedules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which products customers reorder at a steady interval, and when the next order is due.

    The dates of a customer and product are a set, combined before the shuffle; it has at most one
    entry for each day of the history. Only those with enough dates are searched."""
    orders = read_table(spark, base_dir, "order_export").where("customer_id IS NOT NULL AND product_id IS NOT NULL AND datetime IS NOT NULL")
    dates = orders.groupBy("customer_id", "product_id").agg(F.collect_set(F.unix_date(F.to_date("datetime"))).alias("days"))
    found = dates.where(F.size("days") >= LEAST_DATES).mapInArrow(_find, "customer_id long, product_id string, first int, period_days int, orders int")
    day = lambda after: F.date_from_unix_date(F.col("first") + F.col("period_days") * after)
    return found.select("customer_id", "product_id", "period_days", day(0).alias("first_date"), day(F.col("orders") - 1).alias("last_date"),
                        "orders", day(F.col("orders")).alias("next_date"))


# The result above in DuckDB SQL, over the tables as views.
FIND_REORDER_SCHEDULES_SQL = """
WITH RECURSIVE d AS (SELECT DISTINCT customer_id, product_id, datetime::DATE AS day FROM order_export WHERE product_id IS NOT NULL),
s AS (
  SELECT a.customer_id, a.product_id, a.day AS first_date, b.day - a.day AS period, b.day AS last_date, 2 AS orders
  FROM d a JOIN d b USING (customer_id, product_id)
  WHERE b.day > a.day AND NOT EXISTS (SELECT 1 FROM d c WHERE c.customer_id = a.customer_id AND c.product_id = a.product_id AND c.day = a.day - (b.day - a.day)::INT)
  UNION ALL
  SELECT s.customer_id, s.product_id, first_date, period, d.day, orders + 1
  FROM s JOIN d ON d.customer_id = s.customer_id AND d.product_id = s.product_id AND d.day = s.last_date + s.period::INT),
full_series AS (SELECT customer_id, product_id, first_date, period, max(last_date) AS last_date, max(orders) AS orders FROM s GROUP BY ALL HAVING max(orders) >= 3)
SELECT customer_id, product_id, period::INT AS period_days, first_date, last_date, orders::INT AS orders, last_date + period::INT AS next_date
FROM full_series a
WHERE NOT EXISTS (SELECT 1 FROM full_series b WHERE b.customer_id = a.customer_id AND b.product_id = a.product_id AND b.period < a.period AND a.period % b.period = 0
                  AND b.first_date <= a.first_date AND b.last_date >= a.last_date AND (a.first_date - b.first_date) % b.period = 0)"""
