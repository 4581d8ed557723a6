"""Loading the shop's facts one order year at a time.

A year's rows of every fact lie in folders of their own, so any year can be
loaded again while the others stay as they are. A record is kept of finished
years: after a stop, a backfill goes on with the others.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import MONEY_SUM, SHOP
from shelfwise.sources.storage import exists, list_dirs

# Each fact and the amount that a year's rows are summed by.
FACTS = {
    "fact_orders": "total_amount",
    "fact_order_items": "total_price",
    "fact_payments": "payment_amount",
    "fact_shipments": None,
    "fact_returns": None,
}
FINISHED = "_finished"
NO_YEAR = "__HIVE_DEFAULT_PARTITION__"  # Spark reads a folder of this name as NULL


def order_years(fact_orders: DataFrame) -> DataFrame:
    """``order_sk`` and ``order_year`` of every dated shop order."""
    shop = fact_orders.where((F.col("_source_system") == SHOP) & (F.col("date_id") > 0))
    return shop.select("order_sk", F.floor(F.col("date_id") / 10000).cast("int").alias("order_year"))


def _shop_rows(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("_source_system") == SHOP) if "_source_system" in fact.columns else fact


def store_by_year(fact: DataFrame, years: DataFrame, path: str) -> DataFrame:
    """A fact's shop rows with their ``order_year``, each year in a folder of its own.

    Loading years from it reads each row once, where other facts are joined with ``years`` for every year.
    """
    known = years.dropDuplicates(["order_sk"])
    dated = _shop_rows(fact).join(known, "order_sk", "left").select(*fact.columns, "order_year")
    dated.write.partitionBy("order_year").parquet(path)
    return fact.sparkSession.read.schema(dated.schema).parquet(path)


def of_year(fact: DataFrame, years: DataFrame, year: int | None) -> DataFrame:
    """A fact's shop rows whose order is of a year; with None, those whose order is missing or has no date."""
    if "order_year" in fact.columns:
        return fact.where(F.col("order_year").eqNullSafe(F.lit(year).cast("int"))).drop("order_year")
    shop = _shop_rows(fact)
    if year is None:
        return shop.join(years, "order_sk", "left_anti")
    return shop.join(years.where(F.col("order_year") == year), "order_sk", "left_semi")


def _folder(year: int | None) -> str:
    return f"order_year={NO_YEAR if year is None else year}"


def load_year(facts: dict[str, DataFrame], years: DataFrame, root: str, year: int | None) -> None:
    """Replaces one year's rows of every fact under ``root``, and notes the year as finished."""
    spark = years.sparkSession
    for name, fact in facts.items():
        of_year(fact, years, year).write.mode("overwrite").parquet(f"{root}/{name}/{_folder(year)}")
    spark.range(1).write.mode("overwrite").parquet(f"{root}/{FINISHED}/{_folder(year)}")


def backfill(facts: dict[str, DataFrame], years: DataFrame, root: str, only: Iterable[int | None] | None = None) -> list[int | None]:
    """Loads the years that aren't finished, oldest first and rows without a year last; returns them.

    ``only`` names years to load whether finished or not.
    """
    spark = years.sparkSession
    if only is None:
        # A few rows: the shop's years.
        found = sorted(r["order_year"] for r in years.select("order_year").distinct().collect())
        done = set(list_dirs(spark, f"{root}/{FINISHED}"))
        only = [y for y in [*found, None] if _folder(y) not in done]
    loaded = list(only)
    for year in loaded:
        load_year(facts, years, root, year)
    return loaded


def year_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows and summed amount of every stored fact and order year that has rows."""
    parts = []
    for name, amount in FACTS.items():
        if not exists(spark, f"{root}/{name}"):
            continue
        value = F.sum(F.coalesce(F.col(amount), F.lit(0))) if amount else F.lit(None)
        stored = spark.read.parquet(f"{root}/{name}")
        parts.append(
            stored.groupBy(F.col("order_year").cast("int").alias("order_year"))
            .agg(F.count("*").alias("row_count"), value.cast(MONEY_SUM).alias("amount"))
            .select(F.lit(name).alias("table_name"), "order_year", "row_count", "amount")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
