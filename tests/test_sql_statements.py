"""Each query with a SQL statement of its result matches DuckDB on the same tables."""

import pytest

from kibble.jobs import analytics, builds, catalog, cities, features, mart, matching, orders, patterns, recommendations, reorders
from kibble.streaming import jobs as streams
from support import assert_same_rows, duckdb_frame

CASES = [
    (catalog.classify_catalog_categories, catalog.CLASSIFY_CATALOG_CATEGORIES_SQL),
    (catalog.clean_catalog_prices, catalog.CLEAN_CATALOG_PRICES_SQL),
    (catalog.conform_catalog_columns, catalog.CONFORM_CATALOG_COLUMNS_SQL),
    (catalog.build_products_from_table, catalog.BUILD_PRODUCTS_SQL),
    (catalog.product_pools, catalog.PRODUCT_POOLS_SQL),
    (catalog.validate_catalog_rows, catalog.VALIDATE_CATALOG_ROWS_SQL),
    (cities.union_city_sources, cities.UNION_CITY_SOURCES_SQL),
    (cities.filter_target_countries, cities.FILTER_TARGET_COUNTRIES_SQL),
    (cities.filter_ontario_postal, cities.FILTER_ONTARIO_POSTAL_SQL),
    (orders.markdown_q4_prices, orders.MARKDOWN_Q4_PRICES_SQL),
    (orders.except_delivered_orders, orders.EXCEPT_DELIVERED_ORDERS_SQL),
    (orders.orders_until_cutoff, orders.ORDERS_UNTIL_CUTOFF_SQL),
    (orders.lookup_order_products, orders.LOOKUP_ORDER_PRODUCTS_SQL),
    (orders.expand_fortnightly_repeats, orders.EXPAND_FORTNIGHTLY_REPEATS_SQL),
    (orders.expand_repeats_until_end, orders.EXPAND_REPEATS_UNTIL_END_SQL),
    (orders.detect_order_faults, orders.DETECT_ORDER_FAULTS_SQL),
    (orders.quarantine_faulty_orders, orders.QUARANTINE_FAULTY_ORDERS_SQL),
    (orders.dedup_order_export, orders.DEDUP_ORDER_EXPORT_SQL),
    (orders.check_order_integrity, orders.CHECK_ORDER_INTEGRITY_SQL),
    (orders.reconcile_orders_to_catalog, orders.RECONCILE_ORDERS_TO_CATALOG_SQL),
    (orders.late_export_rows, orders.LATE_EXPORT_ROWS_SQL),
    (orders.audit_prices_against_list, orders.AUDIT_PRICES_AGAINST_LIST_SQL),
    (catalog.track_catalog_changes, catalog.TRACK_CATALOG_CHANGES_SQL),
    (analytics.count_table_rows, analytics.COUNT_TABLE_ROWS_SQL),
    (analytics.hourly_order_profile, analytics.HOURLY_ORDER_PROFILE_SQL),
    (analytics.country_pool_shares, analytics.COUNTRY_POOL_SHARES_SQL),
    (analytics.recurring_order_chains, analytics.RECURRING_ORDER_CHAINS_SQL),
    (analytics.orders_per_customer_histogram, analytics.ORDERS_PER_CUSTOMER_HISTOGRAM_SQL),
    (analytics.top_products_by_orders, analytics.TOP_PRODUCTS_BY_ORDERS_SQL),
    (analytics.profile_order_export, analytics.PROFILE_ORDER_EXPORT_SQL),
    (analytics.customers_from_orders, analytics.CUSTOMERS_FROM_ORDERS_SQL),
    (analytics.markdown_effect_by_month, analytics.MARKDOWN_EFFECT_BY_MONTH_SQL),
    (analytics.approx_hot_products, analytics.APPROX_HOT_PRODUCTS_SQL),
    (analytics.revenue_by_month_and_category, analytics.REVENUE_BY_MONTH_AND_CATEGORY_SQL),
    (analytics.payment_failure_rates, analytics.PAYMENT_FAILURE_RATES_SQL),
    (analytics.repeat_customer_share, analytics.REPEAT_CUSTOMER_SHARE_SQL),
    (analytics.fault_rate_by_day, analytics.FAULT_RATE_BY_DAY_SQL),
    (reorders.find_reorder_schedules, reorders.FIND_REORDER_SCHEDULES_SQL),
    (matching.match_unknown_products, matching.MATCH_UNKNOWN_PRODUCTS_SQL),
    (features.build_order_features, features.BUILD_ORDER_FEATURES_SQL),
    (features.measure_price_response, features.MEASURE_PRICE_RESPONSE_SQL),
    (recommendations.recommend_related_products, recommendations.RECOMMEND_RELATED_PRODUCTS_SQL),
    (patterns.find_order_patterns, patterns.FIND_ORDER_PATTERNS_SQL),
    (mart.build_order_mart, mart.BUILD_ORDER_MART_SQL),
    (builds.export_orders_csv, builds.EXPORT_ORDERS_CSV_SQL),
    (streams.stream_classify_catalog, streams.STREAM_CLASSIFY_CATALOG_SQL),
    (streams.stream_markdown_orders, streams.STREAM_MARKDOWN_ORDERS_SQL),
    (streams.stream_dedup_orders, streams.STREAM_DEDUP_ORDERS_SQL),
    (streams.stream_quarantine_orders, streams.STREAM_QUARANTINE_ORDERS_SQL),
    (streams.stream_daily_order_counts, streams.STREAM_DAILY_ORDER_COUNTS_SQL),
    (streams.stream_late_row_alerts, streams.STREAM_LATE_ROW_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duckdb_frame(base, sql))
