"""Stated laws of jobs without a SQL statement, checked against pandas on the odd tables."""

from collections import Counter

from pyspark.sql import functions as F

from kibble.jobs import analytics, catalog, cities, customers, orders
from kibble.sources.tables import read_table

def _pdf(spark, base, name):
    return read_table(spark, base, name).toPandas()

def test_number_orders_by_time(spark, odd):
    rows = orders.number_orders_by_time(spark, odd).collect()
    assert sorted(r.new_order_id for r in rows) == list(range(len(rows)))
    by_id = sorted(rows, key=lambda r: r.new_order_id)
    assert all(a.datetime <= b.datetime for a, b in zip(by_id, by_id[1:]))
    assert len(rows) == read_table(spark, odd, "order_export").count()

def test_sort_places_by_population(spark, odd):
    rows = cities.sort_places_by_population(spark, odd).collect()
    pops = [r.population for r in rows]
    assert len(rows) == read_table(spark, odd, "us_cities").count()
    non_null = [p for p in pops if p is not None]
    assert pops[:len(non_null)] == non_null and all(p is None for p in pops[len(non_null):])
    assert non_null == sorted(non_null, reverse=True)

def test_top_places_keep_the_largest_populations(spark, odd):
    got = cities.top_places_by_population(spark, odd).toPandas()
    for source, table, k in (("us", "us_cities", 1400), ("ca", "ca_cities", 100), ("world", "world_cities", 200)):
        pdf = _pdf(spark, odd, table)
        expected = pdf["population"].astype(float).sort_values(ascending=False, na_position="last").head(k)
        kept = got[got.source == source]["population"]
        assert Counter(kept.fillna(-1.0)) == Counter(expected.fillna(-1.0))

def test_build_locations(spark, odd):
    rows = cities.build_locations_from_tables(spark, odd).collect()
    assert len(rows) <= 1700
    pops = [r.population for r in rows if r.population is not None]
    assert pops == sorted(pops, reverse=True)
    assert {r.country for r in rows} <= {"USA", "Canada", "Australia", "United Kingdom", "Mexico"}

def test_name_samples(spark, odd):
    names = Counter(r.name for r in read_table(spark, odd, "person_names").collect())
    total = sum(names.values())
    for job, exact in ((customers.sample_customer_names, False), (customers.top_up_name_sample, True)):
        got = Counter(r.customer_name for r in job(spark, odd).collect())
        m = min(4000, total)
        size = sum(got.values())
        assert size == m if exact else m - 4 * m ** 0.5 <= size <= m
        assert all(got[k] <= names[k] for k in got)

def test_assign_customer_cities(spark, odd):
    rows = customers.assign_customer_cities(spark, odd).collect()
    places = {(r.city, r.country) for r in cities.build_locations_from_tables(spark, odd).collect()}
    assert len(rows) == read_table(spark, odd, "person_names").count()
    assert all((r.city, r.country) in places for r in rows)

def test_dedup_catalog_latest(spark, odd):
    got = catalog.dedup_catalog_latest(spark, odd).toPandas()
    pdf = _pdf(spark, odd, "catalog_scrape").dropna(subset=["sku"])
    latest = pdf.groupby("sku")["scraped_at"].max()
    assert len(got) == len(latest) and got["sku"].is_unique
    assert (got.set_index("sku")["scraped_at"].sort_index() == latest.sort_index()).all()

def test_product_table_clean(spark, odd):
    got = catalog.product_table_clean(spark, odd).toPandas()
    assert got["product_id"].is_unique
    assert len(got) == _pdf(spark, odd, "catalog_scrape")["sku"].dropna().nunique()

def test_inject_and_repair_keep_rows(spark, odd):
    base = read_table(spark, odd, "order_export")
    n = base.count()
    dirty = orders.inject_order_faults(spark, odd)
    assert dirty.count() == n
    fixed = orders.repair_order_faults(spark, odd)
    assert fixed.count() == n
    bad = fixed.where(F.col("country").isNotNull() & F.lower("country").isin("usa", "canada", "mexico")
                      & ~F.col("country").isin("USA", "Canada", "Mexico"))
    assert bad.count() == 0
    assert fixed.where((F.col("qty") < 1) | (F.col("qty") > 5) | (F.col("payment_type") == "")).count() == 0

def test_approx_distinct_within_five_percent(spark, odd):
    exact = _pdf(spark, odd, "order_export")
    got = analytics.approx_distinct_customers_by_country(spark, odd).toPandas()
    truth = exact.groupby("country", dropna=False)["customer_id"].nunique()
    for r in got.itertuples():
        key = r.country if isinstance(r.country, str) else float("nan")
        t = truth[key] if isinstance(r.country, str) else truth[truth.index.isna()].iloc[0]
        assert abs(r.distinct_customers - t) <= 0.05 * t
    cats = analytics.approx_distinct_products_by_category(spark, odd).toPandas()
    truth = exact.groupby("product_category", dropna=False)["product_id"].nunique()
    for r in cats.itertuples():
        t = truth[r.product_category] if isinstance(r.product_category, str) else truth[truth.index.isna()].iloc[0]
        assert abs(r.distinct_products - t) <= 0.05 * max(t, 1)

def test_order_integrity_counts_each_kind_by_itself(spark, odd):
    """No task holds several kinds of distinct values at once, nor the order lines of a popular product."""
    plan = orders.check_order_integrity(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan and "LeftOuter" not in plan


def test_check_order_integrity_has_eight_rules(spark, odd):
    got = {r.rule: r.violations for r in orders.check_order_integrity(spark, odd).collect()}
    assert len(got) == 8 and all(v >= 0 for v in got.values())
    pdf = _pdf(spark, odd, "order_export")
    assert got["repeated_order_id"] == len(pdf) - pdf["order_id"].nunique()


def test_late_rows_follow_a_later_time(spark, odd):
    rows = orders.late_export_rows(spark, odd).collect()
    assert rows and len(rows) == len(_brute_late(_pdf(spark, odd, "order_export")))


def _brute_late(pdf):
    latest = pdf.groupby("order_id")["datetime"].max().sort_index().cummax().shift()
    known = pdf[pdf["order_id"].notna()]
    return known[known["order_id"].map(latest) > known["datetime"]]


def test_catalog_quarantine_table(spark, odd):
    import tempfile

    path = tempfile.mkdtemp(prefix="quarantine-", dir="/tmp") + "/catalog"
    checks = catalog.validate_catalog_rows(spark, odd, quarantine_path=path)
    bad = spark.read.parquet(path)
    assert bad.count() == checks.where(F.col("sku_invalid") | F.col("price_unreadable")).count()
    assert {"sku", "name", "price", "breadcrumb", "scraped_at"} <= set(bad.columns)


def test_order_quarantine_table(spark, odd):
    import tempfile

    path = tempfile.mkdtemp(prefix="quarantine-", dir="/tmp") + "/orders"
    clean = orders.quarantine_faulty_orders(spark, odd, quarantine_path=path)
    bad = spark.read.parquet(path)
    assert clean.count() + bad.count() == read_table(spark, odd, "order_export").count()
    reasons = [tuple(r.reasons) for r in bad.select("reasons").collect()]
    order = ["country", "qty", "category", "payment"]
    assert all(r and list(r) == sorted(r, key=order.index) for r in reasons)


def test_profile_of_clean_and_empty_exports(spark, small, tmp_path):
    from kibble.jobs import analytics

    orders = spark.read.parquet(f"{small}/order_export.parquet")
    clean = orders.where("payment_txn_success = 'Y' AND qty = 1 AND payment_type = 'Card' AND country = 'USA' AND product_category <> ''")
    clean.write.parquet(f"{tmp_path}/clean/order_export.parquet")
    got = {r.measure: r.value for r in analytics.profile_order_export(spark, f"{tmp_path}/clean").collect()}
    assert got == {"payment:Card": 1.0, "failed": 0.0, "qty:1": 1.0, **{f"qty:{q}": 0.0 for q in range(2, 6)},
                   **{f"fault:{f}": 0.0 for f in ("country", "qty", "category", "payment", "any")}}
    orders.limit(0).write.parquet(f"{tmp_path}/empty/order_export.parquet")
    assert analytics.profile_order_export(spark, f"{tmp_path}/empty").count() == 0
