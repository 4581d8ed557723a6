"""Weekly demand per shop category, forecast from a category's level and the shop's season.

One category sells too little in a week to show its own season, so the season
is learnt from all of them: how the same weeks of earlier years compared with
the quarter before them. A category's level is its share of the last year's
units in what the shop sold per week lately.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import SHOP, date_from_key

WEEKS = 13  # forecast, and looked back on for the level
YEAR = 52  # weeks after which the season repeats


def weekly_units(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units per ``category_name`` and ``week_start`` (a Monday) of shop lines with a known product, order and date."""
    shop = F.col("_source_system") == SHOP
    weeks = orders.where(shop).select("order_sk", F.trunc(date_from_key("date_id"), "week").alias("week_start"))
    sold = items.where(shop).select("order_sk", "product_sk", "quantity").join(weeks.where("week_start IS NOT NULL"), "order_sk")
    sold = sold.groupBy("product_sk", "week_start").agg(F.sum("quantity").alias("units"))
    named = sold.join(products.where(shop).select("product_sk", "category_name"), "product_sk")
    return named.groupBy("category_name", "week_start").agg(F.sum("units").cast("bigint").alias("units"))


def season(before: DataFrame) -> DataFrame:
    """How many times the weekly mean of the quarter before them the coming weeks sell: ``week`` (from 0), ``factor``.

    ``before`` has ``ago``, the weeks from a past week to the first coming one,
    and ``units``. A year counts if the history reaches back over the whole
    quarter before its weeks; without any, every factor is 1.
    """
    totals = before.groupBy("ago").agg(F.sum("units").alias("units"))
    years = totals.agg(F.floor((F.max("ago") - WEEKS) / YEAR).alias("years"))
    totals = totals.crossJoin(F.broadcast(years))  # a row per week of history
    year, earlier = F.ceil(F.col("ago") / YEAR), F.floor((F.col("ago") - 1) / YEAR)
    same = totals.where(year <= F.col("years")).groupBy((year * YEAR - F.col("ago")).alias("week")).agg(F.sum("units").alias("units"))
    quarters = totals.where(earlier.between(1, F.col("years")) & ((F.col("ago") - 1) % YEAR < WEEKS))
    level = quarters.agg((F.sum("units") / WEEKS).alias("level"))
    weeks = before.sparkSession.range(WEEKS).select(F.col("id").alias("week")).crossJoin(F.broadcast(level))
    factor = F.when(F.col("level") > 0, F.coalesce("units", F.lit(0)) / F.col("level")).otherwise(1.0)
    return weeks.join(same, "week", "left").select("week", factor.alias("factor"))


def demand_forecast(sales: DataFrame, categories: DataFrame, first_week: dt.date) -> DataFrame:
    """Forecast and actual units of every category in the ``WEEKS`` weeks from ``first_week``, a Monday.

    ``sales`` is the result of ``weekly_units``; only weeks before
    ``first_week`` are learnt from. A category that sold nothing in the year
    before is forecast at 0.
    """
    start = F.lit(first_week)
    before = sales.where(F.col("week_start") < start).withColumn("ago", (F.datediff(start, "week_start") / 7).cast("int"))
    year = before.where(F.col("ago") <= YEAR)
    lately = year.agg(
        F.sum("units").alias("all_year"), (F.sum(F.when(F.col("ago") <= WEEKS, F.col("units"))) / WEEKS).alias("weekly")
    )
    share = year.groupBy("category_name").agg(F.sum("units").alias("year_units"))
    levels = share.crossJoin(F.broadcast(lately)).select(
        "category_name", F.expr("try_divide(year_units * coalesce(weekly, 0), all_year)").alias("level")
    )
    rows = categories.select("category_name").distinct().crossJoin(F.broadcast(season(before)))
    rows = rows.withColumn("week_start", F.date_add(start, (F.col("week") * 7).cast("int")))
    rows = rows.join(levels, "category_name", "left").join(sales, ["category_name", "week_start"], "left")
    units = F.coalesce(F.col("level") * F.col("factor"), F.lit(0.0))
    return rows.select(
        "category_name", "week_start", F.greatest(units, F.lit(0.0)).alias("forecast_units"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("actual_units"),
    )
