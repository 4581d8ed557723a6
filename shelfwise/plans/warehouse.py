"""The whole warehouse built in one pass from a folder of source tables.

``Warehouse`` wires the layers together lazily: each table is a DataFrame built
on first use and shared by everything downstream, so one job reads each source
once and Catalyst sees the whole plan.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import bronze, dimensions, facts, marts
from shelfwise.plans.snapshots import snapshot
from shelfwise.sources.tables import Sources

# Load time stamped on bronze rows by a full build.
DEFAULT_RUN_TS = dt.datetime(2026, 2, 1)


class Warehouse:
    def __init__(self, spark: SparkSession, folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS):
        self.spark = spark
        self.src = Sources(spark, folder)
        self.run_ts = run_ts

    # snapshots ---------------------------------------------------------------
    @cached_property
    def order_snapshot(self) -> DataFrame:
        return snapshot("orders", self.src.order_extracts)

    @cached_property
    def payment_snapshot(self) -> DataFrame:
        return snapshot("payments", self.src.payment_extracts)

    @cached_property
    def shipment_snapshot(self) -> DataFrame:
        return snapshot("shipments", self.src.shipment_extracts)

    @cached_property
    def return_snapshot(self) -> DataFrame:
        return snapshot("returns", self.src.return_extracts)

    # bronze ------------------------------------------------------------------
    @cached_property
    def bronze_categories(self) -> DataFrame:
        return bronze.bronze_categories(self.src.shop_categories, self.run_ts)

    @cached_property
    def bronze_suppliers(self) -> DataFrame:
        return bronze.bronze_suppliers(self.src.shop_suppliers, self.run_ts)

    @cached_property
    def bronze_warehouses(self) -> DataFrame:
        return bronze.bronze_warehouses(self.src.shop_warehouses, self.run_ts)

    @cached_property
    def bronze_employees(self) -> DataFrame:
        return bronze.bronze_employees(self.src.shop_employees, self.run_ts)

    @cached_property
    def bronze_customers(self) -> DataFrame:
        return bronze.bronze_customers(self.src.shop_customers, self.run_ts)

    @cached_property
    def bronze_products(self) -> DataFrame:
        return bronze.bronze_products(self.src.shop_products, self.run_ts)

    @cached_property
    def bronze_order_lines(self) -> DataFrame:
        return bronze.bronze_order_lines(self.src.order_lines, self.run_ts)

    @cached_property
    def bronze_orders(self) -> DataFrame:
        return bronze.bronze_versions("orders", self.order_snapshot, self.run_ts)

    @cached_property
    def bronze_payments(self) -> DataFrame:
        return bronze.bronze_versions("payments", self.payment_snapshot, self.run_ts)

    @cached_property
    def bronze_shipments(self) -> DataFrame:
        return bronze.bronze_versions("shipments", self.shipment_snapshot, self.run_ts)

    @cached_property
    def bronze_returns(self) -> DataFrame:
        return bronze.bronze_versions("returns", self.return_snapshot, self.run_ts)

    @cached_property
    def bronze_basket_orders(self) -> DataFrame:
        return bronze.bronze_basket_orders(self.src.basket_orders, self.run_ts)

    @cached_property
    def bronze_basket_products(self) -> DataFrame:
        return bronze.bronze_basket_products(self.src.basket_products, self.run_ts)

    @cached_property
    def bronze_basket_aisles(self) -> DataFrame:
        return bronze.bronze_basket_aisles(self.src.basket_products, self.run_ts)

    @cached_property
    def bronze_basket_departments(self) -> DataFrame:
        return bronze.bronze_basket_departments(self.src.basket_products, self.run_ts)

    @cached_property
    def bronze_basket_lines(self) -> DataFrame:
        return bronze.bronze_basket_lines(self.src.basket_lines, self.src.basket_orders, self.run_ts)

    # dimensions --------------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dimensions.dim_customers(self.bronze_customers, self.src.basket_orders)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dimensions.dim_products(
            self.bronze_products, self.src.shop_categories, self.src.shop_suppliers, self.src.basket_products
        )

    @cached_property
    def dim_suppliers(self) -> DataFrame:
        return dimensions.dim_suppliers(self.src.shop_suppliers)

    @cached_property
    def dim_warehouses(self) -> DataFrame:
        return dimensions.dim_warehouses(self.bronze_warehouses, self.src.shipment_extracts)

    @cached_property
    def dim_employees(self) -> DataFrame:
        return dimensions.dim_employees(self.src.shop_employees)

    # facts -------------------------------------------------------------------
    @cached_property
    def fact_orders(self) -> DataFrame:
        return facts.fact_orders(self.bronze_orders, self.src.basket_orders)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return facts.fact_order_items(self.bronze_order_lines, self.src.basket_lines)

    @cached_property
    def fact_payments(self) -> DataFrame:
        return facts.fact_payments(self.bronze_payments)

    @cached_property
    def fact_shipments(self) -> DataFrame:
        return facts.fact_shipments(self.bronze_shipments)

    @cached_property
    def fact_returns(self) -> DataFrame:
        return facts.fact_returns(self.bronze_returns)

    @cached_property
    def fact_orders_history(self) -> DataFrame:
        return facts.fact_orders_history(self.bronze_orders)

    @cached_property
    def fact_payment_history(self) -> DataFrame:
        return facts.fact_payment_history(self.bronze_payments)

    @cached_property
    def fact_shipment_history(self) -> DataFrame:
        return facts.fact_shipment_history(self.bronze_shipments)

    @cached_property
    def fact_returns_history(self) -> DataFrame:
        return facts.fact_returns_history(self.bronze_returns)

    # marts -------------------------------------------------------------------
    @cached_property
    def sales_daily(self) -> DataFrame:
        return marts.sales_daily(self.fact_orders, self.dim_date)

    @cached_property
    def sales_by_category(self) -> DataFrame:
        return marts.sales_by_category(
            self.fact_order_items, self.fact_orders, self.dim_date, self.dim_products, self.fact_returns
        )

    def customer_rfm(self, as_of: dt.date) -> DataFrame:
        return marts.customer_rfm(self.dim_customers, self.fact_orders, as_of)

    @cached_property
    def payment_summary(self) -> DataFrame:
        return marts.payment_summary(self.fact_payments, self.dim_date)

    @cached_property
    def product_performance(self) -> DataFrame:
        return marts.product_performance(self.dim_products, self.fact_order_items, self.fact_returns)

    @cached_property
    def returns_by_product(self) -> DataFrame:
        return marts.returns_by_product(self.dim_products, self.fact_order_items, self.fact_returns)

    @cached_property
    def returns_detail(self) -> DataFrame:
        return marts.returns_detail(self.fact_returns, self.fact_orders, self.dim_customers)

    @cached_property
    def fulfillment_times(self) -> DataFrame:
        return marts.fulfillment_times(self.fact_orders_history, self.fact_shipments)

    @cached_property
    def category_revenue_share(self) -> DataFrame:
        return marts.category_revenue_share(self.sales_by_category)

    @cached_property
    def category_revenue_trend(self) -> DataFrame:
        return marts.category_revenue_trend(self.sales_by_category)
