"""Silver dimensions: conformed customers and products over both feeds, plus
suppliers, warehouses, employees and the calendar.

Each feed's natural key is hashed together with a feed label, so equal ids from
the shop and the basket export stay two distinct members.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import (
    BASKET,
    MONEY,
    SHOP,
    clean,
    date_key,
    normalize_tier,
    surrogate_key,
    trim_spaces,
)
from shelfwise.operators.incremental import changed_on_any

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 1, 1)  # exclusive: 2020-01-01 .. 2029-12-31, 3,653 days


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day in ``[start, end)`` with an integer yyyyMMdd key.

    Its size is fixed by the calendar span, not by the data, so joins may
    broadcast it safely.
    """
    days = (end - start).days
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("full_date")).select(
        date_key("full_date").alias("date_id"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day_of_month"),
        (F.weekday("full_date") + 1).alias("day_of_week"),
        F.dayofyear("full_date").alias("day_of_year"),
        F.when(F.weekday("full_date") >= 5, 1).otherwise(0).alias("is_weekend"),
    )


def dim_customers(bronze_customers: DataFrame, basket_orders: DataFrame) -> DataFrame:
    """Shop customers with cleaned contacts and standard tiers, plus basket users."""
    shop = bronze_customers.select(
        surrogate_key(SHOP, "customer_id").alias("customer_sk"),
        F.lit(SHOP).alias("_source_system"),
        F.col("customer_id").cast("string").alias("natural_customer_id"),
        clean("first_name").alias("first_name"),
        clean("last_name").alias("last_name"),
        clean("customer_email").alias("email"),
        clean("customer_phone").alias("phone"),
        clean("customer_address").alias("address"),
        normalize_tier("loyalty_tier").alias("loyalty_tier"),
        F.col("valid_from").alias("customer_since"),
    )
    unknown = F.lit("Unknown")
    basket = basket_orders.select("user_id").distinct().select(
        surrogate_key(BASKET, "user_id").alias("customer_sk"),
        F.lit(BASKET).alias("_source_system"),
        F.col("user_id").cast("string").alias("natural_customer_id"),
        unknown.alias("first_name"),
        unknown.alias("last_name"),
        unknown.alias("email"),
        unknown.alias("phone"),
        unknown.alias("address"),
        unknown.alias("loyalty_tier"),
        F.lit(None).cast("timestamp_ntz").alias("customer_since"),
    )
    return shop.unionByName(basket)


def shop_products_with_lookups(products: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Products left-joined to their category and supplier rows."""
    cat = categories.select(
        "category_id", F.col("category_name"), F.col("updated_at").alias("category_updated_at")
    )
    sup = suppliers.select(
        "supplier_id", F.col("supplier_name"), F.col("updated_at").alias("supplier_updated_at")
    )
    return products.join(cat, "category_id", "left").join(sup, "supplier_id", "left")


def products_to_reprocess(
    products: DataFrame, categories: DataFrame, suppliers: DataFrame, mark: dt.datetime | None
) -> DataFrame:
    """Products whose own row, category or supplier changed after ``mark``."""
    joined = shop_products_with_lookups(products, categories, suppliers)
    changed = changed_on_any(
        joined, ["updated_at", "category_updated_at", "supplier_updated_at"], mark
    )
    return changed.groupBy("product_id").agg(F.max("changed_at").alias("changed_at"))


def dim_products(
    shop_products: DataFrame,
    categories: DataFrame,
    suppliers: DataFrame,
    basket_products: DataFrame,
) -> DataFrame:
    """Conformed products: shop category/supplier lookups, basket department/aisle.

    ``shop_products`` holds one row per product (the bronze table). The
    category and supplier tables are small lookups keyed by id.
    """
    joined = shop_products_with_lookups(shop_products, categories, suppliers)
    shop = joined.select(
        surrogate_key(SHOP, "product_id").alias("product_sk"),
        F.lit(SHOP).alias("_source_system"),
        F.col("product_id").cast("string").alias("natural_product_id"),
        clean("product_name").alias("product_name"),
        clean("category_name").alias("category_name"),
        F.lit("N/A").alias("sub_category_name"),
        clean("supplier_name").alias("supplier_name"),
        F.col("price").cast(MONEY).alias("current_price"),
    )
    basket = basket_products.select(
        surrogate_key(BASKET, "product_id").alias("product_sk"),
        F.lit(BASKET).alias("_source_system"),
        F.col("product_id").cast("string").alias("natural_product_id"),
        clean("product_name").alias("product_name"),
        clean("department_name").alias("category_name"),
        clean("aisle_name").alias("sub_category_name"),
        F.lit("N/A").alias("supplier_name"),
        F.lit(None).cast(MONEY).alias("current_price"),
    )
    return shop.unionByName(basket)


def dim_suppliers(suppliers: DataFrame) -> DataFrame:
    """Suppliers with trimmed contact fields; NULLs stay NULL."""
    return suppliers.select(
        surrogate_key(SHOP, "supplier_id").alias("supplier_sk"),
        F.col("supplier_id").cast("string").alias("natural_supplier_id"),
        trim_spaces("supplier_name").alias("supplier_name"),
        trim_spaces("contact_email").alias("supplier_email"),
        trim_spaces("contact_phone").alias("supplier_phone"),
        trim_spaces("country").alias("supplier_country"),
    )


def dim_warehouses(warehouses: DataFrame, shipments: DataFrame) -> DataFrame:
    """Warehouses with trimmed name and location and their capacity.

    A warehouse that only shipments name is a member without attributes, so
    that every shipment finds its warehouse.
    """
    named = shipments.select("warehouse_id").where("warehouse_id IS NOT NULL").distinct()
    return warehouses.join(named, "warehouse_id", "full").select(
        surrogate_key(SHOP, "warehouse_id").alias("warehouse_sk"),
        F.col("warehouse_id").cast("string").alias("natural_warehouse_id"),
        trim_spaces("warehouse_name").alias("warehouse_name"),
        trim_spaces("location").alias("warehouse_location"),
        F.col("capacity").cast("int").alias("capacity"),
    )


def dim_employees(employees: DataFrame) -> DataFrame:
    """Employees with trimmed names and email, hire date and warehouse key."""
    return employees.select(
        surrogate_key(SHOP, "employee_id").alias("employee_sk"),
        F.col("employee_id").cast("string").alias("natural_employee_id"),
        trim_spaces("first_name").alias("first_name"),
        trim_spaces("last_name").alias("last_name"),
        trim_spaces("email").alias("email"),
        F.col("hire_date").cast("date").alias("hire_date"),
        surrogate_key(SHOP, "warehouse_id").alias("warehouse_sk"),
    )
