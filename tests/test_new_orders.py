"""Laws of continued and of invented order tables."""

import math
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from kibble.functions.faults import fault_count, fault_flags
from kibble.jobs import analytics, catalog, history, orders, synthesis
from kibble.operators.recurrence import repeat_chains
from kibble.sources.tables import ORDER_COLUMNS, read_table


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_history_goes_on(spark, request, which):
    base = request.getfixturevalue(which)
    new = history.extend_order_history(spark, base).collect()
    assert sorted(map(repr, history.extend_order_history(spark, base).collect())) == sorted(map(repr, new))
    old = read_table(spark, base, "order_export").collect()
    by_id = sorted(new, key=lambda r: r.order_id)
    assert [r.order_id for r in by_id] == list(range(max(r.order_id for r in old) + 1, max(r.order_id for r in old) + 1 + len(new)))
    assert all(a.datetime <= b.datetime for a, b in zip(by_id, by_id[1:]))
    assert all(date(2024, 12, 31) <= r.datetime.date() <= date(2025, 3, 30) for r in new)
    assert len({r.payment_txn_id for r in new} - {r.payment_txn_id for r in old}) == len(new)

    expected, lines = {}, {}
    for r in old:
        lines.setdefault((r.customer_id, r.product_id, r.datetime.date()), []).append((r.qty, r.payment_txn_success, r.failure_reason))
    for c in analytics.recurring_order_chains(spark, base).collect():
        if c.orders <= 4 and c.last_date + timedelta(14) >= date(2024, 12, 31):
            of_chain = [x for k in range(c.orders) for x in lines[c.customer_id, c.product_id, c.first_date + timedelta(14 * k)]]
            for k in range(1, 6 - c.orders):
                expected[c.customer_id, c.product_id, c.last_date + timedelta(14 * k)] = of_chain
    repeats = [r for r in new if r.origin == "repeat"]
    assert Counter((r.customer_id, r.product_id, r.datetime.date()) for r in repeats) == Counter(list(expected))
    for r in repeats:
        of_chain = expected[r.customer_id, r.product_id, r.datetime.date()]
        assert any((r.payment_txn_success, r.failure_reason) == x[1:] and (r.qty == x[0] or not 1 <= x[0] <= 5) for x in of_chain)

    people = {r.customer_id: r for r in analytics.customers_from_orders(spark, base).collect()}
    assert all((r.customer_name, r.city, r.country) == (people[r.customer_id].customer_name, people[r.customer_id].city, people[r.customer_id].country) for r in new)
    mean = len(people) * 2.5 * 90 / 1095
    assert abs(len(new) - len(repeats) - mean) <= 4 * math.sqrt(mean)
    products = {r.product_id: r for r in catalog.product_table_clean(spark, base).collect()}
    for r in new:
        p = products.get(r.product_id)
        price = p.price_value if p else None
        assert (r.product_name, r.product_category) == ((p.product_name, p.product_category) if p else (None, None))
        assert r.price == (price * 0.75 if price is not None and r.datetime.month == 12 else price)


SHARES = [lambda r: (r.country, r.product_category), lambda r: (r.datetime.weekday(), r.datetime.hour), lambda r: (r.datetime.year, r.datetime.month),
          lambda r: r.qty, lambda r: r.payment_type, lambda r: (r.payment_txn_success, r.failure_reason)]


def per_customer(spark, df):
    rows = df.groupBy("customer_id").count().collect()
    dated = df.where("product_id IS NOT NULL").withColumn("day", F.to_date("datetime"))
    chained = repeat_chains(dated, ["customer_id", "product_id"], "day", 14).select("customer_id").distinct().count()
    return Counter(r["count"] for r in rows), Counter({True: chained, False: len(rows) - chained}), len(rows)


@pytest.mark.parametrize("which, factor", [("medium", 1.0), ("odd", 2.5)])
def test_synthetic_orders_show_the_patterns(spark, request, which, factor):
    base = request.getfixturevalue(which)
    source = orders.dedup_order_export(spark, base).where(fault_count(fault_flags()) == 0)
    real = source.collect()
    made_table = synthesis.synthesize_orders_like_export(spark, base, factor).cache()
    made = made_table.collect()
    n = len(made)
    assert made_table.columns == list(ORDER_COLUMNS)

    def close(found, expected, total, size):
        for value in expected.keys() | found.keys():
            p = expected[value] / total
            assert abs(found[value] / size - p) <= 8 * math.sqrt(p / size) + 20 / size, value

    for share in SHARES:
        close(Counter(map(share, made)), Counter(map(share, real)), len(real), n)
    (lines, chains, people), (real_lines, real_chains, real_people) = per_customer(spark, made_table), per_customer(spark, source)
    assert people == round(factor * real_people)
    close(lines, real_lines, real_people, people)
    close(chains, real_chains, real_people, people)

    by_id = sorted(made, key=lambda r: r.order_id)
    assert [r.order_id for r in by_id] == list(range(n)) and all(a.datetime <= b.datetime for a, b in zip(by_id, by_id[1:]))
    assert len({r.payment_txn_id for r in made}) == n
    assert {(r.city, r.country) for r in made} <= {(r.city, r.country) for r in real}
    assert len({(r.customer_id, r.customer_name, r.city, r.country) for r in made}) == people
    prices = {}
    for r in real:
        prices.setdefault((r.product_id, r.product_name, r.product_category), set()).add(None if r.price is None else round(r.price / (0.75 if r.datetime.month >= 10 else 1), 6))
    for r in made:
        assert (None if r.price is None else round(r.price / (0.75 if r.datetime.month >= 10 else 1), 6)) in prices[r.product_id, r.product_name, r.product_category]


def test_synthesis_repeats_and_follows_the_seed(spark, small):
    from dataclasses import replace
    make = lambda cfg: sorted(map(repr, synthesis.synthesize_orders_like_export(spark, small, 1.0, cfg).collect()))
    assert make(synthesis.CFG) == make(synthesis.CFG) != make(replace(synthesis.CFG, seed=2))


def test_whole_lines_are_written_once(spark, monkeypatch, tmp_path):
    # Orders made up for the test: 600 customers of two countries, each with a category of its own.
    country = F.when(F.col("id") % 600 % 3 == 0, "USA").otherwise("Canada")
    made_up = spark.range(3000).select(
        F.col("id").alias("order_id"), F.col("id").cast("string").alias("product_id"), (F.col("id") % 600).alias("customer_id"), F.concat(F.lit("City of "), country).alias("city"),
        country.alias("country"), F.concat(F.lit("Product "), "id").alias("product_name"), F.concat(F.lit("for "), country).alias("product_category"), F.lit(1.0).alias("price"),
        F.timestamp_add("HOUR", F.col("id").cast("int"), F.lit("2024-01-01").cast("timestamp_ntz")).alias("datetime"), (F.col("id") % 5 + 1).alias("qty"),
        F.lit("Card").alias("payment_type"), F.lit("Y").alias("payment_txn_success"), F.lit("").alias("failure_reason"))
    names = spark.createDataFrame([("Ann",), ("Bo",)], "name string")
    monkeypatch.setattr("kibble.session.checkpoint_root", lambda spark: str(tmp_path))
    lines = synthesis.synthesize_like(made_up, names, 1.0, group_lines=500).collect()
    written = [spark.read.parquet(str(p)) for p in tmp_path.glob("kibble/*")]
    assert sum(t.count() for t in written if "product_name" in t.schema.simpleString()) == len(lines) == 3000
    assert all(r.city == f"City of {r.country}" and r.product_category == f"for {r.country}" for r in lines)
    assert len({r.customer_id for r in lines}) == 600 and len({r.product_id for r in lines}) > 1500
    assert Counter(r.country for r in lines) == {"USA": 1000, "Canada": 2000}
