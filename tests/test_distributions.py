"""Keyed draws over the exported orders follow their stated distributions (within four
standard errors) and do not depend on how the input is split."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kibble.jobs import orders
from kibble.operators.assign import random_int
from kibble.operators.keys import index_copies, row_key_columns
from kibble.sources.tables import ORDER_COLUMNS, read_table
from support import within_4se


def test_quantities_are_uniform(spark, medium):
    got = Counter(r.qty_drawn for r in orders.draw_quantities(spark, medium).collect())
    n = sum(got.values())
    assert set(got) == {1, 2, 3, 4, 5}
    assert all(within_4se(got[k], n, 0.2) for k in range(1, 6))


def test_payment_types_follow_weights(spark, medium):
    got = Counter(r.payment_drawn for r in orders.draw_payment_types(spark, medium).collect())
    n = sum(got.values())
    for label, p in [("Card", 0.4), ("Internet Banking", 0.1), ("UPI", 0.4), ("Wallet", 0.1)]:
        assert within_4se(got[label], n, p), label


def test_payment_outcomes(spark, medium):
    rows = orders.draw_payment_outcomes(spark, medium).collect()
    n = len(rows)
    failed = [r for r in rows if r.success == "N"]
    assert within_4se(len(failed), n, 0.2)
    assert all((r.reason != "") == (r.success == "N") for r in rows)
    reasons = Counter(r.reason for r in failed)
    assert set(reasons) == {"Insufficient Funds", "Invalid Payment Details", "Transaction Timedout"}
    assert all(within_4se(c, len(failed), 1 / 3) for c in reasons.values())


def test_time_of_day_shape(spark, medium):
    rows = orders.shape_time_of_day(spark, medium).collect()
    weekday = [r for r in rows if r.datetime.weekday() < 5]
    weekend = [r for r in rows if r.datetime.weekday() >= 5]
    assert all(r.shaped_at.date() == r.datetime.date() and r.shaped_at.microsecond == 0 for r in rows)
    hours = Counter(r.shaped_at.hour for r in weekday)
    for h in range(24):
        assert within_4se(hours[h], len(weekday), 0.125 if 18 <= h <= 21 else 0.025), h
    hours = Counter(r.shaped_at.hour for r in weekend)
    assert all(within_4se(hours[h], len(weekend), 1 / 24) for h in range(24))


def test_drawn_timestamps_by_month(spark, medium):
    from datetime import datetime
    rows = orders.draw_order_timestamps(spark, medium).collect()
    start, end = datetime(2022, 1, 1), datetime(2024, 12, 31)
    span = (end - start).total_seconds()
    assert all(start <= r.drawn_at < end and r.drawn_at.microsecond == 0 for r in rows)
    months = Counter((r.drawn_at.year, r.drawn_at.month) for r in rows)
    for (y, m), c in months.items():
        lo = datetime(y, m, 1)
        hi = datetime(y + (m == 12), m % 12 + 1, 1)
        share = (min(hi, end) - lo).total_seconds() / span
        assert within_4se(c, len(rows), share), (y, m)


def test_pool_shares_by_country(spark, medium):
    rows = orders.assign_products_by_country(spark, medium).collect()
    for country, expected in [("Canada", {"canada": 0.6, "favourites": 0.1, "all": 0.3}),
                              ("USA", {"favourites": 0.25, "all": 0.75})]:
        sub = [r for r in rows if r.country == country]
        got = Counter(r.pool for r in sub)
        for pool, p in expected.items():
            assert within_4se(got[pool], len(sub), p), (country, pool)
    assert all(r.product_id is not None for r in rows)


def test_recurring_sample_and_poisson_copies(spark, medium):
    customers = read_table(spark, medium, "order_export").select("customer_id").distinct().count()
    kept = orders.sample_recurring_customers(spark, medium).count()
    assert abs(kept - 0.2 * customers) <= 4 * math.sqrt(0.16 * customers)
    copies = Counter(r.customer_id for r in orders.resample_customers_poisson(spark, medium).collect())
    per_k = Counter(copies.values())
    per_k[0] = customers - len(copies)
    for k in range(0, 7):
        p = math.exp(-2.5) * 2.5 ** k / math.factorial(k)
        assert within_4se(per_k[k], customers, p), k


def test_fault_rates(spark, medium):
    dirty = orders.inject_order_faults(spark, medium)
    clean = read_table(spark, medium, "order_export")
    assert dirty.count() == clean.count()
    n = clean.count()
    blank = dirty.where(F.col("payment_type") == "").count() - clean.where(F.col("payment_type") == "").count()
    assert within_4se(blank, n, 0.05 * 0.33)


def test_draws_do_not_depend_on_the_split(spark, medium):
    base = read_table(spark, medium, "order_export")

    def draws(df):
        keyed = index_copies(df, list(ORDER_COLUMNS))
        out = random_int(keyed, "q", 1, 5, 9, "split", row_key_columns())
        return sorted((r.order_id, r.datetime, r.q) for r in out.select("order_id", "datetime", "q").collect())

    assert draws(base.repartition(3)) == draws(base.repartition(11).orderBy(F.rand(1)))


@pytest.mark.parametrize("job", [orders.draw_quantities, orders.draw_payment_types])
def test_another_seed_gives_other_rows(spark, small, job):
    from dataclasses import replace

    a = sorted(map(tuple, job(spark, small).collect()))
    b = sorted(map(tuple, job(spark, small, cfg=replace(orders.CFG, seed=2)).collect()))
    assert a != b


@pytest.mark.parametrize("job", [orders.shape_time_of_day, orders.draw_order_timestamps, orders.markdown_q4_prices,
                                 orders.expand_repeats_until_end])
def test_results_do_not_depend_on_the_session_time_zone(spark, small, job):
    old = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(map(tuple, job(spark, small).collect()), key=str))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == results[1] == results[2]


def test_name_sample_is_proportional_to_repeats(spark, medium):
    from kibble.jobs import customers

    names = Counter(r.name for r in read_table(spark, medium, "person_names").collect())
    total = sum(names.values())
    m = min(4000, total)
    got = Counter(r.customer_name for r in customers.sample_customer_names(spark, medium).collect())
    p = m / total
    for name, r in names.most_common(20):
        sd = math.sqrt(r * p * (1 - p))
        assert abs(got[name] - r * p) <= 4 * sd + 1e-9, name


def test_cities_are_uniform_over_locations(spark, medium):
    from kibble.jobs import cities, customers

    places = [(r.city, r.country) for r in cities.build_locations_from_tables(spark, medium).collect()]
    got = Counter((r.city, r.country) for r in customers.assign_customer_cities(spark, medium).collect())
    n = sum(got.values())
    # Identical (city, country) pairs among the locations share their draws.
    weight = Counter(places)
    expected = {k: n * w / len(places) for k, w in weight.items()}
    chi2 = sum((got[k] - e) ** 2 / e for k, e in expected.items())
    df = len(expected) - 1
    assert abs(chi2 - df) <= 4 * math.sqrt(2 * df)


def test_order_attributes_together(spark, medium):
    rows = orders.add_order_attributes(spark, medium).collect()
    n = len(rows)
    assert n == read_table(spark, medium, "order_export").count()
    assert len({r.payment_txn_id for r in rows}) == n
    assert all((r.failure_reason != "") == (r.payment_txn_success == "N") for r in rows)
    assert all(1 <= r.qty <= 5 and r.ecommerce_website_name == "shop.example.com" for r in rows)
    weekday = [r for r in rows if r.datetime.weekday() < 5]
    evening = sum(18 <= r.datetime.hour <= 21 for r in weekday)
    assert within_4se(evening, len(weekday), 0.5)
    cards = sum(r.payment_type == "Card" for r in rows)
    assert within_4se(cards, n, 0.4)
