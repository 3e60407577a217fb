"""Laws of the star schema: keys resolve, and loading again changes nothing."""

import pytest

from kibble.jobs import analytics, catalog, mart


@pytest.mark.parametrize("which", ["small", "odd"])
def test_tables_join_without_loss_and_loads_repeat(spark, request, tmp_path, which):
    base = request.getfixturevalue(which)
    read = lambda name: spark.read.parquet(f"{tmp_path}/{name}")
    kept = {}
    for _ in range(2):
        fact = mart.build_order_mart(spark, base, str(tmp_path))
        rows = fact.count()
        joined = fact.join(read("customers"), "customer_id").join(read("products"), "product_id", "left")
        assert joined.count() == rows
        now = {name: sorted(map(repr, read(name).collect())) for name in ("orders", "customers", "products")}
        assert not kept or now == kept
        kept = now
    assert sorted(map(repr, analytics.customers_from_orders(spark, base).collect())) == kept["customers"]
    known = {r.product_id for r in catalog.product_table_clean(spark, base).collect()}
    added = read("products").where("scraped_at IS NULL").collect()
    assert {r.product_id for r in added}.isdisjoint(known)
    assert all(r.product_name is None and r.product_category is None for r in added)
    assert len(kept["products"]) == len(known) + len(added)


def test_unresolved_keys_are_counted(spark):
    fact = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None), (5, "c")], "order_id long, product_id string")
    products = spark.createDataFrame([("a",), ("a",), ("b",)], "product_id string")
    assert mart.unresolved_keys(fact, products, "product_id") == 3
