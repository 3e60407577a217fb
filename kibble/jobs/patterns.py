"""Trends in the order table that nobody named beforehand."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.jobs.orders import DEDUP_ORDER_EXPORT_SQL, dedup_order_export
from kibble.session import materialize

# What is compared with what, in this order: names and SQL expressions.
ATTRIBUTES = {
    "country": "country", "product_category": "product_category", "payment_type": "payment_type", "payment_txn_success": "payment_txn_success",
    "qty": "qty", "year": "year(datetime)", "month": "month(datetime)", "weekday": "weekday(datetime) + 1", "hour": "hour(datetime)",
}


def attribute_pairs(rows: DataFrame, attributes: dict[str, str], least_expected: float = 5.0, errors: float = 4.0) -> DataFrame:
    """Pairs of values of different attributes that meet more or less often than by chance.

    ``orders`` counts the rows with both values, ``expected`` is the product of their own counts
    divided by all rows, and ``lift`` the ratio of the two. Returned are pairs with at least
    ``least_expected`` whose count is more than ``errors`` square roots of it away. NULL is a value
    of its own. Pairs that never meet are found too.

    One pass counts all pairs of attributes, combined before the shuffle; a value's own count is
    that of its pair with itself. Which values could have met at all follows from their counts: they are
    joined by the power of two that the other count must reach, so rare values meet nothing."""
    names = list(attributes)
    texts = {name: F.expr(value).cast("string") for name, value in attributes.items()}
    both = [F.struct(F.lit(a).alias("attribute_1"), texts[a].alias("value_1"), F.lit(b).alias("attribute_2"), texts[b].alias("value_2"))
            for a, b in itertools.combinations_with_replacement(names, 2)]
    counts = rows.select(F.inline(F.array(*both))).groupBy("attribute_1", "value_1", "attribute_2", "value_2").agg(F.count(F.lit(1)).alias("orders"))
    counts = materialize(counts, rows.sparkSession, "attribute_pairs")

    single = counts.where("attribute_1 = attribute_2").select(F.col("attribute_1").alias("attribute"), F.col("value_1").alias("value"), F.col("orders").alias("rows"))
    total = single.where(F.col("attribute") == names[0]).agg(F.sum("rows")).first()[0] or 0
    power = F.floor(F.log2("rows")).cast("int")
    needed = F.floor(F.log2(F.lit(max(1.0, least_expected * total)))).cast("int") - power - 1
    first = single.select(F.col("attribute").alias("attribute_1"), F.col("value").alias("value_1"), F.col("rows").alias("rows_1"),
                          F.explode(F.sequence(F.greatest(F.lit(0), needed), F.greatest(F.lit(0), needed, F.lit(int(math.log2(total or 1)))))).alias("power"))
    order = F.create_map(*[x for i, name in enumerate(names) for x in (F.lit(name), F.lit(i))])
    second = single.select(F.col("attribute").alias("attribute_2"), F.col("value").alias("value_2"), F.col("rows").alias("rows_2"), power.alias("power"))
    able = first.join(second, "power").where(order[F.col("attribute_1")] < order[F.col("attribute_2")])
    able = able.withColumn("expected", F.col("rows_1") * F.col("rows_2") / F.lit(total)).where(F.col("expected") >= least_expected)
    met = counts.toDF("a1", "v1", "a2", "v2", "orders")
    same = ((F.col("attribute_1") == F.col("a1")) & F.col("value_1").eqNullSafe(F.col("v1"))
            & (F.col("attribute_2") == F.col("a2")) & F.col("value_2").eqNullSafe(F.col("v2")))
    found = able.join(met, same, "left").withColumn("orders", F.coalesce("orders", F.lit(0).cast("long")))
    return found.where(F.abs(F.col("orders") - F.col("expected")) > errors * F.sqrt("expected")).select(
        "attribute_1", "value_1", "attribute_2", "value_2", "orders", "expected", (F.col("orders") / F.col("expected")).alias("lift"))


def find_order_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values of order attributes that meet far more or less often than chance, over one line per order."""
    return attribute_pairs(dedup_order_export(spark, base_dir), ATTRIBUTES)


# The result above in DuckDB SQL, over the tables as views.
_VALUES = " UNION ALL ".join(f"SELECT order_id, {i} AS i, '{name}' AS attribute, ({sql})::VARCHAR AS value FROM o" for i, (name, sql) in enumerate(
    (ATTRIBUTES | {"weekday": "isodow(datetime)"}).items()))
FIND_ORDER_PATTERNS_SQL = f"""
WITH o AS ({DEDUP_ORDER_EXPORT_SQL}),
v AS ({_VALUES}),
n AS (SELECT i, attribute, value, count(*) AS n FROM v GROUP BY ALL),
met AS (SELECT a.i, a.value AS value_1, b.i AS j, b.value AS value_2, count(*) AS orders FROM v a JOIN v b ON a.order_id IS NOT DISTINCT FROM b.order_id AND a.i < b.i GROUP BY ALL),
p AS (SELECT a.i, b.i AS j, a.attribute AS attribute_1, a.value AS value_1, b.attribute AS attribute_2, b.value AS value_2,
             a.n * b.n / (SELECT count(*) FROM o) AS expected FROM n a JOIN n b ON a.i < b.i),
x AS (SELECT p.*, coalesce(orders, 0) AS orders FROM p LEFT JOIN met ON p.i = met.i AND p.j = met.j
        AND p.value_1 IS NOT DISTINCT FROM met.value_1 AND p.value_2 IS NOT DISTINCT FROM met.value_2)
SELECT attribute_1, value_1, attribute_2, value_2, orders, expected, orders / expected AS lift
FROM x WHERE expected >= 5 AND abs(orders - expected) > 4 * sqrt(expected)"""
