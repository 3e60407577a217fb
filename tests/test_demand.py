"""The demand forecast on exported orders."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from kibble.jobs.orders import dedup_order_export
from kibble.models.demand import ORIGIN, forecast_demand
from kibble.sources.tables import read_table


def _forecasts(orders, origin=ORIGIN):
    return {r.product_id: (r.average, r.forecast) for r in forecast_demand(orders, origin).collect()}


def _units(spark, folder, begin, end):
    day = F.to_date("datetime")
    rows = dedup_order_export(spark, folder).where("product_id IS NOT NULL AND qty BETWEEN 1 AND 5").where((day >= F.lit(begin)) & (day < F.lit(end)))
    return {r.product_id: r.units for r in rows.groupBy("product_id").agg(F.sum("qty").alias("units")).collect()}


def test_forecast_is_closer_than_the_average(spark, medium):
    orders = read_table(spark, medium, "order_export")
    for origin in (ORIGIN, date(2024, 9, 10)):
        found = _forecasts(orders, origin)
        actual = _units(spark, medium, origin, origin + timedelta(days=14))
        year = _units(spark, medium, origin - timedelta(days=364), origin)
        assert {p: a for p, (a, _) in found.items()} == {p: units / 26 for p, units in year.items()}
        error = lambda which: sum((row[which] - actual.get(p, 0)) ** 2 / (1 + row[0]) for p, row in found.items())
        assert error(1) <= 0.97 * error(0)


def test_later_orders_change_nothing(spark, odd):
    orders = read_table(spark, odd, "order_export")
    before = orders.where(F.to_date("datetime") < F.lit(ORIGIN))
    found = _forecasts(orders)
    assert found and found == _forecasts(before)
    assert all(forecast >= 0 for _, forecast in found.values())


def test_short_and_empty_histories(spark, odd):
    orders = read_table(spark, odd, "order_export")
    assert _forecasts(orders.limit(0)) == {}
    newest = orders.where((F.to_date("datetime") < F.lit(ORIGIN)) & (F.to_date("datetime") >= F.lit(ORIGIN - timedelta(days=14))))
    assert all(average == forecast for average, forecast in _forecasts(newest).values())
