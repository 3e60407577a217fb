"""Physical plans stay on the JVM: no Python UDF evaluation in any table job."""

import pytest

from kibble.jobs import analytics, catalog, cities, customers, orders

JOBS = [
    catalog.classify_catalog_categories, catalog.clean_catalog_prices, catalog.dedup_catalog_latest,
    catalog.product_pools, cities.top_places_by_population, cities.union_city_sources,
    customers.sample_customer_names, customers.assign_customer_cities,
    orders.markdown_q4_prices, orders.draw_order_timestamps, orders.shape_time_of_day,
    orders.draw_payment_types, orders.draw_payment_outcomes, orders.assign_products_by_country,
    orders.inject_order_faults, orders.dedup_order_export, orders.repair_order_faults,
    orders.expand_repeats_until_end, analytics.profile_order_export, analytics.customers_from_orders,
    analytics.recurring_order_chains, analytics.approx_hot_products,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_scans_are_pruned_and_filtered(spark, small):
    plan = orders.orders_until_cutoff(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(datetime), LessThanOrEqual(datetime" in plan
    plan = analytics.top_products_by_orders(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<product_id:string>" in plan
