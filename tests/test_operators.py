"""Operators on small inputs built here, odd rows included."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from kibble.functions.timeparts import ntz, seasonal_adjust
from kibble.operators import keys as keys_module
from kibble.operators.faults import dedup_by_fewest_faults, inject_faults, repair_faults
from kibble.operators.keys import dense_ids, index_copies
from kibble.operators.recurrence import expand_recurrence, expand_until, repeat_chains
from kibble.operators.relational import except_distinct, filter_prefix, top_k
from kibble.operators.sampling import resample_poisson, sample_exact_n, sample_n
from kibble.operators.versions import number_versions
from kibble.plans.orders import one_row_per_sku
from kibble.sources.tables import ORDER_SCHEMA


def test_lines_of_a_popular_product_stay_apart_in_repair(spark):
    lines = spark.range(4000, numPartitions=4).select(F.lit("p").alias("product_id"), F.lit("usa").alias("country"), F.lit(1).cast("long").alias("qty"),
                                                      F.when(F.col("id") % 100 == 0, "").otherwise("toys").alias("product_category"), F.lit("").alias("payment_type"))
    categories = spark.createDataFrame([("p", "beds")], "product_id string, repaired_category string").hint("shuffle_hash")
    got = repair_faults(lines.hint("shuffle_hash"), categories).withColumn("part", F.spark_partition_id())
    assert {(r.product_category, r.country, r.payment_type): r["count"] for r in got.groupBy("product_category", "country", "payment_type").count().collect()} == {
        ("toys", "USA", None): 3960, ("beds", "USA", None): 40}
    assert max(r["count"] for r in got.groupBy("part").count().collect()) <= 1000


def test_filter_prefix_first_character_only(spark):
    # Made-up postal prefixes.
    df = spark.createDataFrame([("M5V",), ("K1A H2X",), ("H2X K1A",), ("m5v",), (None,), (" M5V",), ("",)], "postal string")
    got = sorted(r.postal for r in filter_prefix(df, "postal", ["L", "M", "K", "N"]).collect())
    assert got == ["K1A H2X", "M5V"]


def test_top_k_ties_and_nulls(spark):
    df = spark.createDataFrame([(1, 9), (2, 5), (3, 5), (4, None)], "id long, population long")
    got = [(r.id, r.population) for r in top_k(df, "population", 2, ["id"]).collect()]
    assert got == [(1, 9), (2, 5)]


def test_except_distinct_is_a_set_difference(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "x string")
    right = spark.createDataFrame([("b",)], "x string")
    assert sorted(r.x or "" for r in except_distinct(left, right).collect()) == ["", "a"]


def test_seasonal_adjust(spark):
    df = spark.createDataFrame([(datetime(2024, 9, 30, 23, 59, 59),), (datetime(2024, 10, 1),),
                                (datetime(2024, 12, 31),), (datetime(2024, 2, 1),)], "ts timestamp_ntz")
    got = [r.p for r in df.select(seasonal_adjust(F.lit(100.0), F.col("ts"), [10, 11, 12], 0.75).alias("p")).collect()]
    assert got == [100.0, 75.0, 75.0, 100.0]


def _dates(df):
    return sorted(r.datetime for r in df.collect())


def test_expand_recurrence_examples(spark):
    end = ntz(datetime(2024, 12, 31))
    rows = [(datetime(2024, 1, 1, 10),), (datetime(2024, 12, 3, 10),), (datetime(2024, 12, 3),)]
    df = spark.createDataFrame(rows, "datetime timestamp_ntz")
    got = _dates(expand_recurrence(df, "datetime", 14, 4, end))
    assert got == sorted([datetime(2024, 1, 1, 10), datetime(2024, 1, 15, 10), datetime(2024, 1, 29, 10),
                          datetime(2024, 2, 12, 10), datetime(2024, 2, 26, 10),
                          datetime(2024, 12, 3, 10), datetime(2024, 12, 17, 10),
                          datetime(2024, 12, 3), datetime(2024, 12, 17), datetime(2024, 12, 31)])


def test_expand_until_counts(spark):
    end = ntz(datetime(2024, 12, 31))
    df = spark.createDataFrame([(datetime(2024, 12, 3),), (datetime(2025, 1, 1),), (datetime(2024, 11, 1, 1),)],
                               "datetime timestamp_ntz")
    got = _dates(expand_until(df, "datetime", 14, end))
    assert got == sorted([datetime(2024, 12, 3), datetime(2024, 12, 17), datetime(2024, 12, 31),
                          datetime(2024, 11, 1, 1), datetime(2024, 11, 15, 1), datetime(2024, 11, 29, 1),
                          datetime(2024, 12, 13, 1), datetime(2024, 12, 27, 1)])


def test_dense_ids_with_ties_and_copies(spark):
    rows = [(i % 7, i % 3) for i in range(500)]
    df = spark.createDataFrame(rows, "t long, v long").repartition(5)
    out = dense_ids(df, ["t", "v"], "rid", num_partitions=6).collect()
    assert sorted(r.rid for r in out) == list(range(500))
    by_id = sorted(out, key=lambda r: r.rid)
    assert all((a.t, a.v) <= (b.t, b.v) for a, b in zip(by_id, by_id[1:]))


def test_index_copies_numbers_each_group(spark, monkeypatch):
    # One hot group larger than the chunk size takes the spread-out branch.
    monkeypatch.setattr(keys_module, "COPY_CHUNK", 4)
    rows = [("hot",)] * 23 + [("a",), ("a",), (None,), (None,), ("b",)]
    df = spark.createDataFrame(rows, "x string").repartition(3)
    out = index_copies(df, ["x"]).collect()
    groups = {}
    for r in out:
        groups.setdefault(r.x, []).append(r._copy)
    assert sorted(groups["hot"]) == list(range(23))
    assert sorted(groups["a"]) == [0, 1] and sorted(groups[None]) == [0, 1] and groups["b"] == [0]


def test_sample_n_returns_all_of_a_small_input(spark):
    df = spark.range(10)
    assert sample_n(df, 4000, 1, "s", ["id"]).count() == 10
    assert sample_n(df.limit(0), 4000, 1, "s", ["id"]).count() == 0


def test_sample_exact_n_is_exact(spark):
    df = spark.range(5000)
    assert sample_exact_n(df, 123, 3, "s", ["id"]).count() == 123
    got = sample_exact_n(df, 123, 3, "s", ["id"])
    assert got.count() == 123 and got.distinct().count() == 123


def test_resample_poisson_copies_are_numbered(spark):
    out = resample_poisson(spark.range(2000), 2.5, 1, "p", ["id"], "copy").collect()
    per = {}
    for r in out:
        per.setdefault(r.id, []).append(r.copy)
    assert all(sorted(v) == list(range(len(v))) for v in per.values())
    assert abs(len(out) - 5000) < 4 * (5000 ** 0.5)


def _orders(spark, rows):
    # A made-up order line; each test overrides the fields it probes.
    base = dict(order_id=1, product_id="1", customer_name="A", city="X", country="USA", customer_id=1,
                product_name="P", product_category="food", price=1.0, datetime=datetime(2024, 1, 1), qty=1,
                payment_type="Card", ecommerce_website_name="shop.example.com", payment_txn_id=1,
                payment_txn_success="Y", failure_reason="")
    return spark.createDataFrame([tuple({**base, **r}[c] for c in ORDER_SCHEMA.fieldNames()) for r in rows],
                                 ORDER_SCHEMA)


def test_inject_faults_fraction_zero_and_one(spark):
    df = _orders(spark, [{"order_id": i} for i in range(50)])
    assert sorted(inject_faults(df, 0.0, 0.33, 1, "f", ["order_id"]).collect()) == sorted(df.collect())
    hit = inject_faults(df, 1.0, 1.0, 1, "f", ["order_id"]).collect()
    assert all(r.country == "usa" and r.product_category == "" and r.payment_type == "" for r in hit)
    assert all(0 <= r.qty <= 99 for r in hit)


def test_dedup_prefers_fewest_faults_then_column_order(spark):
    df = _orders(spark, [
        {"order_id": 1, "country": "usa"}, {"order_id": 1}, {"order_id": 1},
        {"order_id": 2, "customer_name": "B"}, {"order_id": 2, "customer_name": None},
        {"order_id": 3, "qty": 50, "payment_type": ""}, {"order_id": 3, "qty": 70},
    ])
    got = {r.order_id: r for r in dedup_by_fewest_faults(df).collect()}
    assert got[1].country == "USA"
    assert got[2].customer_name is None
    assert got[3].qty == 70


@pytest.mark.parametrize("most", [0, 1 << 21])
def test_dedup_is_the_same_for_few_and_many_repeated_keys(spark, monkeypatch, most):
    monkeypatch.setattr("kibble.operators.faults.MOST_REPEATED", most)
    df = _orders(spark, [{"order_id": 1, "qty": 70}, {"order_id": 1, "qty": 2}, {"order_id": 2, "qty": 80}, {"order_id": None, "qty": 3}, {"order_id": None, "qty": 90}])
    found = dedup_by_fewest_faults(df)
    assert found.columns == df.columns
    assert sorted((r.order_id or 0, r.qty) for r in found.collect()) == [(0, 3), (1, 2), (2, 80)]


def test_repeat_chains(spark):
    d = [datetime(2024, 1, 1), datetime(2024, 1, 15), datetime(2024, 1, 29), datetime(2024, 3, 1),
         datetime(2024, 3, 15), datetime(2024, 5, 1), datetime(2024, 1, 2)]
    df = spark.createDataFrame([(1, "p", x) for x in d] + [(1, "p", d[0])], "c long, p string, ts timestamp_ntz")
    df = df.withColumn("d", F.to_date("ts"))
    got = sorted((str(r.first_date), str(r.last_date), r.orders) for r in repeat_chains(df, ["c", "p"], "d", 14).collect())
    assert got == [("2024-01-01", "2024-01-29", 3), ("2024-03-01", "2024-03-15", 2)]


def test_dense_ids_when_partitions_are_merged(spark):
    # Many small range partitions that adaptive execution merges before numbering.
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        df = spark.range(0, 3000).select((F.col("id") % 97).alias("t"), F.col("id")).repartition(7)
        out = dense_ids(df, ["t", "id"], "rid").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    by_id = sorted(out, key=lambda r: r.rid)
    assert [r.rid for r in by_id] == list(range(3000))
    assert all((a.t, a.id) < (b.t, b.id) for a, b in zip(by_id, by_id[1:]))


def test_product_pools_number_each_pool(spark):
    from kibble.operators import assign

    rows = [(str(i % 40), c) for i, c in enumerate(["food", "toys", "gift", "fish", "treats", "other"] * 30)]
    products = spark.createDataFrame(rows + [(None, "food")], "product_id string, product_category string")

    def collect():
        return sorted(map(tuple, assign.product_pools(products).collect()))

    small = collect()
    sizes = {(p, n) for p, _, _, n in small}
    assert ("all", 40) in sizes
    assert all(sorted(i for q, _, i, _ in small if q == p) == list(range(n)) for p, n in sizes)


def test_row_hashes_see_null_positions(spark):
    from kibble.operators.keys import row_hashes

    df = spark.createDataFrame([(None, "a"), ("a", None), ("a", None)], "x string, y string")
    h1, h2 = row_hashes(["x", "y"])
    got = [(r.a, r.b) for r in df.select(h1.alias("a"), h2.alias("b")).collect()]
    assert got[0] != got[1] and got[1] == got[2]


def test_one_row_per_sku_prefers_readable_prices(spark):
    rows = [("1", "N/A"), ("1", "$12.99"), ("1", None), ("2", "N/A"), ("2", None), ("3", None), (None, "$5")]
    products = spark.createDataFrame(rows, "product_id string, price string")
    assert sorted(map(tuple, one_row_per_sku(products).collect())) == [("1", "$12.99"), ("2", None), ("3", None)]


def test_expand_until_stops_within_the_second(spark):
    end = datetime(2024, 1, 15)
    df = spark.createDataFrame([(1, datetime(2024, 1, 1)), (2, datetime(2024, 1, 1, 0, 0, 0, 500_000)), (3, datetime(2024, 1, 15, 0, 0, 0, 500_000))],
                               "id int, at timestamp_ntz")
    got = sorted((r.id, r.occurrence) for r in expand_until(df, "at", 14, ntz(end)).collect())
    assert got == [(1, 0), (1, 1), (2, 0)]


def test_versions_of_a_hot_key_go_on_across_ranges(spark):
    draw = random.Random(6)
    rows = [(k, t, (draw.choice("ab"),)) for k, n in [("a", 5), ("b", 900), ("c", 1), ("d", 40), ("é", 300)] for t in range(n)]
    df = spark.createDataFrame(rows, "k string, t int, state struct<v:string>").repartition(5)
    expected, before = {}, {}
    for k, t, state in rows:
        same = k in before and before[k][0] == state
        before[k] = (state, before[k][1] + (not same) if k in before else 1)
        expected[k, t] = before[k][1]
    for partitions in (None, 1, 13):
        got = number_versions(df, "k", "t", "state", partitions)
        assert {(r.k, r.t): r.version for r in got.collect()} == expected and got.columns == ["k", "t", "state", "version"]
    assert number_versions(df.limit(0), "k", "t", "state").count() == 0
