"""Integrity laws of the built customer and order tables."""

import math
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from kibble.jobs import builds, customers
from kibble.plans.locations import build_locations
from kibble.sources.tables import ORDER_COLUMNS, read_table
from support import duckdb_frame


@pytest.fixture(scope="module")
def built(spark, small):
    return builds.build_orders(spark, small).collect()


def test_build_customers(spark, small):
    rows = customers.build_customers(spark, small).collect()
    names = read_table(spark, small, "person_names").count()
    m = min(4000, names)
    assert m - 4 * m ** 0.5 <= len(rows) <= m
    assert len({r.customer_id for r in rows}) == len(rows)
    assert all(r.city is not None and r.country is not None for r in rows)


def test_order_laws(spark, small, built):
    assert [c for c in ORDER_COLUMNS] == list(built[0].asDict())
    ids = sorted(r.order_id for r in built)
    assert ids == list(range(len(built)))
    by_id = sorted(built, key=lambda r: r.order_id)
    assert all(a.datetime <= b.datetime for a, b in zip(by_id, by_id[1:]))
    assert len({r.payment_txn_id for r in built}) == len(built)
    assert all((r.failure_reason != "") == (r.payment_txn_success == "N") for r in built)
    assert all(1 <= r.qty <= 5 for r in built)
    assert all(datetime(2022, 1, 1) <= r.datetime <= datetime(2024, 12, 31) for r in built)
    skus = {r.sku for r in read_table(spark, small, "catalog_scrape").select("sku").collect()}
    assert all(r.product_id is None or r.product_id in skus for r in built)
    places = {}
    for r in built:
        places.setdefault(r.customer_id, set()).add((r.customer_name, r.city, r.country))
    assert all(len(v) == 1 for v in places.values())


def test_build_is_repeatable_and_faults_keep_rows(spark, small, built):
    final = builds.build_dataset_from_tables(spark, small)
    assert final.count() == len(built)
    again = sorted(map(tuple, builds.build_orders(spark, small).collect()))
    assert again == sorted(map(tuple, built))
    out = final.where(~F.col("country").isin("USA", "Canada", "Australia", "United Kingdom", "Mexico")
                      & F.col("country").isNotNull()).count()
    assert out <= 0.05 * len(built) + 4 * (len(built) * 0.05) ** 0.5


def test_one_time_orders_follow_poisson(spark, medium):
    people = customers.build_customers(spark, medium)
    n_customers = people.count()
    rows = builds.build_one_time_orders(spark, medium).select("customer_id").collect()
    target = 2.5 * n_customers
    assert abs(len(rows) - target) <= 4 * math.sqrt(target)
    per = Counter(Counter(r.customer_id for r in rows).values())
    per[0] = n_customers - sum(per.values())
    for k in range(6):
        p = math.exp(-2.5) * 2.5 ** k / math.factorial(k)
        se = math.sqrt(p * (1 - p) / n_customers)
        assert abs(per[k] / n_customers - p) <= 4 * se, k


def test_locations_are_the_most_populous_places(spark, small):
    got = build_locations(*[read_table(spark, small, t) for t in ("us_cities", "ca_cities", "world_cities")]).collect()
    for country, sql in [
        (["USA"], "SELECT population FROM us_cities ORDER BY population DESC NULLS LAST, id LIMIT 1400"),
        (["Canada"], "SELECT population FROM ca_cities WHERE postal[1] IN ('L', 'M', 'K', 'N') ORDER BY population DESC NULLS LAST, id LIMIT 100"),
        (["Australia", "United Kingdom", "Mexico"], "SELECT population FROM world_cities WHERE country IN ('Australia', 'United Kingdom', 'Mexico') ORDER BY population DESC NULLS LAST, id LIMIT 200"),
    ]:
        expected = sorted(duckdb_frame(small, sql)["population"].dropna().astype(int))
        assert expected and sorted(r.population for r in got if r.country in country and r.population is not None) == expected
    sizes = [-1 if r.population is None else r.population for r in got]
    assert sizes == sorted(sizes, reverse=True)


def test_recurring_orders_repeat_every_fortnight(spark, medium):
    people = customers.build_customers(spark, medium).count()
    scraped = dict(read_table(spark, medium, "catalog_scrape").groupBy("sku").count().collect())
    lines = {}
    for r in builds.build_recurring_orders(spark, medium).collect():
        lines.setdefault(r.customer_id, []).append(r)
    assert abs(len(lines) - 0.2 * people) <= 4 * math.sqrt(0.16 * people) + 0.01 * people
    redrawn = 0
    for rows in lines.values():
        assert len({(r.product_id, r.qty, r.payment_txn_success, r.failure_reason) for r in rows}) == 1
        dates = sorted({r.datetime.date() for r in rows})
        assert len(dates) <= 5 and all((b - a).days == 14 for a, b in zip(dates, dates[1:]))
        assert len(dates) == 5 or dates[-1] + timedelta(14) >= date(2024, 12, 31)
        assert len(rows) == len(dates) * scraped.get(rows[0].product_id, 1)
        redrawn += len({r.payment_type for r in rows}) > 1
    assert redrawn > len(lines) / 2


def test_dataset_is_sorted_and_marked_down(spark, small, built):
    clean = {r.order_id: r for r in built}
    final = builds.build_dataset_from_tables(spark, small).collect()
    assert [r.order_id for r in final] == sorted(clean)
    for r in final:
        price = clean[r.order_id].price
        assert r.price == (price * 0.75 if price is not None and r.datetime.month >= 10 else price)
