"""Scans of the two source feeds and writers for warehouse tables.

The shop feed is a live order database read by an extract job; the basket feed
is a static export. Both arrive here as Parquet (or CSV / JDBC for the original
systems). Every read declares its schema, so a drifted file fails loudly
instead of silently changing types.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelfwise.session import fit_tasks
from shelfwise.sources.storage import stored_bytes


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


TS = TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    "shop_categories": _schema(
        ("category_id", LongType()),
        ("category_name", StringType()),
        ("parent_category_id", LongType()),
        ("updated_at", TS),
    ),
    "shop_suppliers": _schema(
        ("supplier_id", LongType()),
        ("supplier_name", StringType()),
        ("contact_email", StringType()),
        ("contact_phone", StringType()),
        ("country", StringType()),
        ("updated_at", TS),
    ),
    "shop_customers": _schema(
        ("customer_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("email", StringType()),
        ("phone", StringType()),
        ("address", StringType()),
        ("loyalty_tier", StringType()),
        ("valid_from", TS),
        ("valid_to", TS),
        ("is_current", BooleanType()),
        ("updated_at", TS),
    ),
    "shop_products": _schema(
        ("product_id", LongType()),
        ("product_name", StringType()),
        ("category_id", LongType()),
        ("supplier_id", LongType()),
        ("price", DecimalType(10, 2)),
        ("valid_from", TS),
        ("valid_to", TS),
        ("is_current", BooleanType()),
        ("updated_at", TS),
    ),
    "order_lines": _schema(
        ("order_id", LongType()),
        ("product_id", LongType()),
        ("quantity", IntegerType()),
        ("unit_price", DecimalType(10, 2)),
        ("subtotal", DecimalType(12, 2)),
        ("updated_at", TS),
    ),
    "order_extracts": _schema(
        ("order_id", LongType()),
        ("customer_id", LongType()),
        ("order_date", TS),
        ("status", StringType()),
        ("total_amount", DecimalType(12, 2)),
        ("updated_at", TS),
        ("extracted_at", TS),
    ),
    "payment_extracts": _schema(
        ("payment_id", LongType()),
        ("order_id", LongType()),
        ("payment_method", StringType()),
        ("amount", DecimalType(12, 2)),
        ("payment_date", TS),
        ("status", StringType()),
        ("updated_at", TS),
        ("extracted_at", TS),
    ),
    "shipment_extracts": _schema(
        ("shipment_id", LongType()),
        ("order_id", LongType()),
        ("warehouse_id", LongType()),
        ("shipment_date", TS),
        ("carrier", StringType()),
        ("status", StringType()),
        ("updated_at", TS),
        ("extracted_at", TS),
    ),
    "return_extracts": _schema(
        ("return_id", LongType()),
        ("order_id", LongType()),
        ("customer_id", LongType()),
        ("return_date", TS),
        ("reason", StringType()),
        ("status", StringType()),
        ("updated_at", TS),
        ("extracted_at", TS),
    ),
    "shop_employees": _schema(
        ("employee_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("email", StringType()),
        ("hire_date", DateType()),
        ("warehouse_id", LongType()),
        ("updated_at", TS),
    ),
    "shop_warehouses": _schema(
        ("warehouse_id", LongType()),
        ("warehouse_name", StringType()),
        ("location", StringType()),
        ("capacity", IntegerType()),
        ("updated_at", TS),
    ),
    "basket_orders": _schema(
        ("order_id", LongType()),
        ("user_id", LongType()),
        ("eval_set", StringType()),
        ("order_number", IntegerType()),
        ("order_day_of_week", IntegerType()),
        ("order_hour_of_day", IntegerType()),
        ("days_since_prior_order", DoubleType()),
    ),
    "basket_lines": _schema(
        ("order_id", LongType()),
        ("product_id", LongType()),
        ("add_to_cart_order", IntegerType()),
        ("reordered", IntegerType()),
    ),
    "basket_products": _schema(
        ("product_id", LongType()),
        ("product_name", StringType()),
        ("aisle_id", LongType()),
        ("aisle_name", StringType()),
        ("department_id", LongType()),
        ("department_name", StringType()),
    ),
}

SHOP_TABLES = (
    "shop_categories",
    "shop_suppliers",
    "shop_customers",
    "shop_products",
    "order_lines",
    "order_extracts",
    "payment_extracts",
    "shipment_extracts",
    "return_extracts",
)
SITE_TABLES = ("shop_warehouses", "shop_employees")
BASKET_TABLES = ("basket_orders", "basket_lines", "basket_products")
SOURCE_TABLES = SHOP_TABLES + BASKET_TABLES


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan a Parquet table, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load a basket export file with a declared schema and a header row."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    since=None,
    change_column: str = "updated_at",
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Scan a shop table over JDBC, pushing the change filter to the database.

    ``since`` becomes ``WHERE change_column > since``; Spark pushes the literal
    into the database query. Partition bounds split the scan into parallel
    range reads on a numeric key.
    """
    options = dict(properties or {})
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in options.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    df = reader.load()
    if since is not None:
        from pyspark.sql import functions as F

        df = df.where(F.col(change_column) > F.lit(since))
    return df


class Sources:
    """Lazy handles on the source tables of one data folder.

    Each property scans its table once per ``Sources`` object with the declared
    schema, so all jobs built from one object share the same scan nodes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        fit_tasks(spark, sum(stored_bytes(spark, self.path(name)) for name in SCHEMAS))

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), SCHEMAS.get(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            df = self.table(name)
            self.__dict__[name] = df
            return df
        raise AttributeError(name)

    @cached_property
    def all(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in SOURCE_TABLES}


def overwrite(df: DataFrame, path: str, sort_by: list[str] | None = None, partition_by: list[str] | None = None) -> None:
    """Replace a whole table, clustered by ``sort_by`` within each file."""
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append(df: DataFrame, path: str) -> None:
    """Keyless insert into a table."""
    df.write.mode("append").parquet(path)
