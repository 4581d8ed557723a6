"""Demand forecast: better than a flat one, blind to later orders, and defined without history."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.functions.columns import SHOP
from shelfwise.plans import forecast
from shelfwise.plans.warehouse import Warehouse

START = dt.date(2025, 9, 29)
SALES = "category_name string, week_start date, units bigint"


def flat_error(sales, rows):
    """Absolute errors of repeating each category's mean of the quarter before."""
    lately = {}
    for r in sales.where(F.col("week_start").between(START - dt.timedelta(weeks=13), START - dt.timedelta(days=1))).collect():
        lately[r.category_name] = lately.get(r.category_name, 0) + r.units / 13
    return sum(abs(lately.get(r.category_name, 0) - r.actual_units) for r in rows)


@pytest.mark.parametrize("sample", ["sf0.001", "odd", "sf0.01"])
def test_forecast_beats_a_flat_one_and_ignores_later_orders(spark, data_root, sample):
    w = Warehouse(spark, os.path.join(data_root, sample))
    sales = forecast.weekly_units(w.fact_order_items, w.fact_orders, w.dim_products).cache()
    rows = jobs.demand_forecast(spark, os.path.join(data_root, sample)).collect()
    shop = w.dim_products.where(F.col("_source_system") == SHOP)
    categories = {r.category_name for r in shop.select("category_name").distinct().collect()}
    assert {(r.category_name, r.week_start) for r in rows} == {
        (c, START + dt.timedelta(weeks=i)) for c in categories for i in range(13)
    }
    assert len(rows) == 13 * len(categories)
    assert all(r.forecast_units >= 0 for r in rows)
    sold = {(r.category_name, r.week_start): r.units for r in sales.collect()}
    assert all(r.actual_units == sold.get((r.category_name, r.week_start), 0) for r in rows)
    if sum(r.actual_units for r in rows) >= 2000:
        assert sum(abs(r.forecast_units - r.actual_units) for r in rows) <= 0.75 * flat_error(sales, rows)

    doubled = sales.withColumn("units", F.when(F.col("week_start") >= F.lit(START), F.col("units") * 2).otherwise(F.col("units")))
    again = forecast.demand_forecast(doubled, shop.select("category_name"), START).collect()
    before = {(r.category_name, r.week_start): r.forecast_units for r in rows}
    assert all(r.forecast_units == pytest.approx(before[r.category_name, r.week_start]) for r in again)
    sales.unpersist()


def weeks_before(n):
    return START - dt.timedelta(weeks=n)


def test_season_is_learnt_from_earlier_years(spark):
    rows = [("tea", weeks_before(n), 10) for n in range(1, 66)]
    rows[51] = ("tea", weeks_before(52), 30)  # the first coming week, a year ago
    sales = spark.createDataFrame(rows, SALES)
    names = spark.createDataFrame([("tea",), ("tea",), ("ink",)], "category_name string")
    got = {(r.category_name, r.week_start): r for r in forecast.demand_forecast(sales, names, START).collect()}
    assert len(got) == 26
    level = 10.0
    assert got["tea", START].forecast_units == pytest.approx(3 * level)
    assert got["tea", START + dt.timedelta(weeks=1)].forecast_units == pytest.approx(level)
    assert got["ink", START].forecast_units == 0  # never sold


def test_short_or_no_history(spark):
    names = spark.createDataFrame([("tea",)], "category_name string")
    short = spark.createDataFrame([("tea", weeks_before(n), 13) for n in (1, 2)], SALES)
    assert {r.forecast_units for r in forecast.demand_forecast(short, names, START).collect()} == {2.0}
    none = forecast.demand_forecast(short.limit(0), names, START).collect()
    assert [(r.forecast_units, r.actual_units) for r in none] == [(0.0, 0)] * 13
