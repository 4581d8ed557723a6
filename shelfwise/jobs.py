"""Runnable jobs: each takes a Spark session and a folder of source tables and
returns the DataFrame the job produces.

Jobs that maintain a stored table (bronze loads, histories) write it under the
cluster's shared folder (``spark.checkpoint.dir``) and return the table as
read back, which also cuts the query lineage at that point.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import SHOP, normalize_tier as tier, trim_spaces
from shelfwise.operators.incremental import latest_image
from shelfwise.operators.scd2 import current_versions
from shelfwise.plans import backfill, basket, bronze, forecast, history, loads, marts, quality, quarantine, refresh as scheduled, retention
from shelfwise.plans.dimensions import products_to_reprocess as pick_products
from shelfwise.plans.warehouse import DEFAULT_RUN_TS, Warehouse
from shelfwise.session import new_work_dir

RFM_AS_OF = dt.date(2026, 1, 1)


def store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table under the shared folder and read it back."""
    path = new_work_dir(spark, name)
    df.write.mode("overwrite").option("compression", scheduled.COMPRESSION).parquet(path)
    return spark.read.parquet(path)


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(spark, folder, DEFAULT_RUN_TS)


# ------------------------------------------------------------------ bronze


def bronze_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Shop categories into an empty bronze target (keyed upsert on category_id)."""
    w = _wh(spark, folder)
    return store(spark, bronze.load_keyed("categories", None, w.src.shop_categories, w.run_ts, None), "bronze_categories")


def bronze_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Shop suppliers into an empty bronze target (keyed upsert on supplier_id)."""
    w = _wh(spark, folder)
    return store(spark, bronze.load_keyed("suppliers", None, w.src.shop_suppliers, w.run_ts, None), "bronze_suppliers")


def bronze_warehouses(spark: SparkSession, folder: str) -> DataFrame:
    """Shop warehouses into an empty bronze target (keyed upsert on warehouse_id)."""
    w = _wh(spark, folder)
    return store(spark, bronze.load_keyed("warehouses", None, w.src.shop_warehouses, w.run_ts, None), "bronze_warehouses")


def bronze_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Shop employees into an empty bronze target (keyed upsert on employee_id)."""
    w = _wh(spark, folder)
    return store(spark, bronze.load_keyed("employees", None, w.src.shop_employees, w.run_ts, None), "bronze_employees")


def bronze_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Latest image per shop customer into bronze: contact columns renamed, flag as text."""
    w = _wh(spark, folder)
    return store(spark, bronze.load_keyed("customers", None, w.src.shop_customers, w.run_ts, None), "bronze_customers")


def bronze_products(spark: SparkSession, folder: str) -> DataFrame:
    """Latest row per shop product into bronze: price as money, flag as text."""
    w = _wh(spark, folder)
    return store(spark, bronze.load_keyed("products", None, w.src.shop_products, w.run_ts, None), "bronze_products")


def bronze_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every shop order line into bronze, repeats kept; later loads replace whole (order, product) pairs."""
    w = _wh(spark, folder)
    return store(spark, bronze.load_order_lines(None, w.src.order_lines, w.run_ts, None), "bronze_order_lines")


def _bronze_versions(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    w = _wh(spark, folder)
    history = getattr(w, {"orders": "order_snapshot", "payments": "payment_snapshot",
                          "shipments": "shipment_snapshot", "returns": "return_snapshot"}[entity])
    return store(spark, bronze.load_versions(entity, None, history, w.run_ts, None), f"bronze_{entity}")


def bronze_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order versions copied from the order history into bronze with business names."""
    return _bronze_versions(spark, folder, "orders")


def bronze_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment versions copied from the payment history into bronze with business names."""
    return _bronze_versions(spark, folder, "payments")


def bronze_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Shipment versions copied from the shipment history into bronze with business names."""
    return _bronze_versions(spark, folder, "shipments")


def bronze_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Return versions copied from the return history into bronze with business names."""
    return _bronze_versions(spark, folder, "returns")


def bronze_basket_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The basket order export, read with its declared schema and overwritten (never appended)."""
    return store(spark, _wh(spark, folder).bronze_basket_orders, "bronze_basket_orders")


def bronze_basket_products(spark: SparkSession, folder: str) -> DataFrame:
    """The basket product export, read with its declared schema and overwritten."""
    return store(spark, _wh(spark, folder).bronze_basket_products, "bronze_basket_products")


def bronze_basket_aisles(spark: SparkSession, folder: str) -> DataFrame:
    """The basket aisle lookup built from the product export and overwritten."""
    return store(spark, _wh(spark, folder).bronze_basket_aisles, "bronze_basket_aisles")


def bronze_basket_departments(spark: SparkSession, folder: str) -> DataFrame:
    """The basket department lookup built from the product export and overwritten."""
    return store(spark, _wh(spark, folder).bronze_basket_departments, "bronze_basket_departments")


def bronze_basket_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the prior and train line tables and return both, tagged by split."""
    return bronze.write_basket_lines(_wh(spark, folder).bronze_basket_lines, new_work_dir(spark, "bronze_basket_lines"))


# --------------------------------------------------------------- snapshots


def order_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Version history of every shop order (status and total are checked), stored."""
    return store(spark, _wh(spark, folder).order_snapshot, "order_snapshot")


def payment_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Version history of every payment (status and amount are checked), stored."""
    return store(spark, _wh(spark, folder).payment_snapshot, "payment_snapshot")


def shipment_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Version history of every shipment (status, carrier and warehouse are checked), stored."""
    return store(spark, _wh(spark, folder).shipment_snapshot, "shipment_snapshot")


def return_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Version history of every return (status and reason are checked), stored."""
    return store(spark, _wh(spark, folder).return_snapshot, "return_snapshot")


# -------------------------------------------------------------- dimensions


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed customers of both feeds with cleaned contacts and standard tiers."""
    return _wh(spark, folder).dim_customers


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed products of both feeds with category, sub-category, supplier and price."""
    return _wh(spark, folder).dim_products


def dim_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Shop suppliers with surrogate keys and trimmed contact fields."""
    return _wh(spark, folder).dim_suppliers


def dim_warehouses(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouses with trimmed name and location and capacity, and those that only shipments name."""
    return _wh(spark, folder).dim_warehouses


def dim_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Employees with trimmed names and email, and the key of their warehouse."""
    return _wh(spark, folder).dim_employees


def normalize_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Latest tier spelling per customer next to its standard form."""
    latest = latest_image(_wh(spark, folder).src.shop_customers, ["customer_id"], "updated_at")
    return latest.select("customer_id", F.col("loyalty_tier").alias("raw_tier"), tier("loyalty_tier").alias("loyalty_tier"))


# ------------------------------------------------------------------- facts


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders: open shop versions plus basket orders with placeholders."""
    return _wh(spark, folder).fact_orders


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines of both feeds: shop lines merged per (order, product), basket lines as they are."""
    return _wh(spark, folder).fact_order_items


def fact_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Current payments from the open payment versions."""
    return _wh(spark, folder).fact_payments


def fact_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Current shipments from the open shipment versions."""
    return _wh(spark, folder).fact_shipments


def fact_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Current returns from the open return versions."""
    return _wh(spark, folder).fact_returns


def fact_orders_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every order version with a closed interval end, for point-in-time and lead-time work."""
    return _wh(spark, folder).fact_orders_history


def fact_payment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment version with a closed interval end."""
    return _wh(spark, folder).fact_payment_history


def fact_shipment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every shipment version with a closed interval end."""
    return _wh(spark, folder).fact_shipment_history


def fact_returns_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every return version with a closed interval end."""
    return _wh(spark, folder).fact_returns_history


# ------------------------------------------------------------------- marts


def sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Shop orders, revenue and average order value for every calendar day (empty days are zero)."""
    return _wh(spark, folder).sales_daily


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly shop sales and approved-return rate per category and sub-category."""
    return _wh(spark, folder).sales_by_category


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency, monetary value and rule-based segment of every shop customer."""
    return _wh(spark, folder).customer_rfm(RFM_AS_OF)


def payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily payment amounts and status rates per payment method."""
    return _wh(spark, folder).payment_summary


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """All-time units, revenue and return count of every product of both feeds."""
    return _wh(spark, folder).product_performance


def returns_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Approved returns per shop product with the most frequent reason."""
    return _wh(spark, folder).returns_by_product


def returns_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every return with its original order and its customer's loyalty tier."""
    return _wh(spark, folder).returns_detail


def fulfillment_times(spark: SparkSession, folder: str) -> DataFrame:
    """Status milestones and hour lead times of every order seen as pending."""
    return _wh(spark, folder).fulfillment_times


def category_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each shop category and its share of all category revenue."""
    return _wh(spark, folder).category_revenue_share


def category_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per shop category."""
    return _wh(spark, folder).category_revenue_trend


def fulfillment_by_warehouse_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly delivery speed per warehouse from the order milestones."""
    return marts.fulfillment_by_warehouse_month(_wh(spark, folder).fulfillment_times)


def order_lines_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with its order, customer, product, payments, parcels and return, stored as one table."""
    w = _wh(spark, folder)
    return store(spark, marts.order_lines_wide(
        w.fact_order_items, w.fact_orders, w.dim_customers, w.dim_products, w.fact_payments, w.fact_shipments, w.fact_returns
    ), "order_lines_wide")


def customer_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Statement of account of every shop customer: orders, payments and the running balance."""
    src = _wh(spark, folder).src
    payments = latest_image(src.payment_extracts, ["payment_id"], "extracted_at")
    return marts.customer_ledger(latest_image(src.order_extracts, ["order_id"], "extracted_at"), payments)


def sales_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Sales at every level of month, category and the customer's tier at the time, stored for the dashboard."""
    w = _wh(spark, folder)
    orders = current_versions(w.order_snapshot)
    return store(spark, marts.sales_overview(w.fact_order_items, orders, w.src.shop_customers, w.dim_products), "sales_overview")


def quarantine_load(spark: SparkSession, folder: str) -> DataFrame:
    """Shop facts stored as published or held, by the declared checks; returns what was found in the held rows."""
    w = _wh(spark, folder)
    domain = {(table, column): values for table, column, values in quality.DOMAINS}
    domains = {
        "order_status": domain["order_extracts", "status"],
        "payment_method": domain["payment_extracts", "payment_method"],
        "payment_status": domain["payment_extracts", "status"],
        "carrier": domain["shipment_extracts", "carrier"],
        "shipment_status": domain["shipment_extracts", "status"],
        "return_reason": domain["return_extracts", "reason"],
        "return_status": domain["return_extracts", "status"],
    }
    facts = {name: getattr(w, name) for name in quarantine.KEYS}
    root = new_work_dir(spark, "checked_facts")
    return quarantine.load_checked(spark, root, facts, w.src.shop_products, w.src.shop_warehouses, domains)


# ----------------------------------------------------------------- quality

FRESHNESS_AS_OF = dt.datetime(2026, 1, 1, 12, 0, 0)



def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the required columns of every source table."""
    return quality.not_null_violations(_wh(spark, folder).src)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that repeat where one row per key is promised."""
    return quality.duplicate_keys(_wh(spark, folder).src)


def accepted_values_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside each declared domain, per table and column."""
    return quality.accepted_values_violations(_wh(spark, folder).src)


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign keys without a parent row, across the shop schema and the basket feed."""
    return quality.orphan_references(_wh(spark, folder).src)


def expression_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking the declared row rules, counted per table and rule."""
    return quality.expression_violations(_wh(spark, folder).src)


def range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with values outside inclusive bounds."""
    return quality.range_violations(_wh(spark, folder).src)


def row_count_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every source table and the calendar against their bounds."""
    w = _wh(spark, folder)
    return quality.row_count_bounds(w.src, w.dim_date)


def version_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Empty, inverted or overlapping versions in the four histories."""
    w = _wh(spark, folder)
    q = quality
    return q.version_overlaps(
        q.snapshot_histories(w.order_snapshot, w.payment_snapshot, w.shipment_snapshot, w.return_snapshot)
    )


def date_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Breaks of more than one day between neighbouring order dates."""
    return quality.order_date_gaps(_wh(spark, folder).src.order_extracts)


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Source against bronze row counts for the reconciled tables."""
    w = _wh(spark, folder)
    return quality.reconcile_counts(
        w.src,
        {
            "order_lines": w.bronze_order_lines,
            "customers": w.bronze_customers,
            "products": w.bronze_products,
            "orders": w.bronze_orders,
            "payments": w.bronze_payments,
        },
    )


def order_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Shop orders whose total misses the sum of their lines by more than 0.10."""
    w = _wh(spark, folder)
    return quality.order_total_mismatches(w.fact_orders, w.fact_order_items)


def returns_not_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """Returns whose order is not delivered."""
    w = _wh(spark, folder)
    return quality.returns_not_delivered(w.fact_returns, w.fact_orders)


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Age of each shop source's newest change, graded against its limits."""
    return quality.source_freshness(_wh(spark, folder).src, FRESHNESS_AS_OF)


def key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Primary and foreign key violations of the shop schema on current rows."""
    return quality.key_audit(_wh(spark, folder).src)


# Histories that many checks read, directly or through the facts built on
# them; their windows are computed once per run.
SHARED_BY_CHECKS = ("order_snapshot", "payment_snapshot", "shipment_snapshot", "return_snapshot")
# Tables that several checks read, in an order in which each is built from those before it. The
# line fact isn't among them: it is the largest by far, and building it takes little more than reading it.
CHECKED_OFTEN = ("dim_customers", "dim_products", "fact_orders", "fact_returns", "sales_daily", "product_performance")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The declared suite over a full build; shared tables are computed once.

    The version histories behind most checks, and the tables that several
    checks read, are written once under the shared folder and read back, so no
    check recomputes them and no executor has to hold them in memory; the
    one-row-per-check summary is stored too.
    """
    w = _wh(spark, folder)
    for name in (*SHARED_BY_CHECKS, *CHECKED_OFTEN):
        w.__dict__[name] = store(spark, getattr(w, name), f"checked_{name}")
    return store(spark, quality.quality_report(w.src, w, FRESHNESS_AS_OF), "quality_report")


# ----------------------------------------------------------------- history

AS_OF_INSTANT = dt.datetime(2025, 6, 30, 23, 59, 59)
STATUS_DAYS = (dt.date(2023, 1, 1), dt.date(2025, 12, 31))
MIGRATION_MONTHS = (dt.date(2023, 1, 31), dt.date(2025, 11, 30))
LOOKBACK = dt.timedelta(hours=2)



def order_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Latest image of every shop order from the extract log."""
    return history.order_current_state(_wh(spark, folder).src.order_extracts)


def orders_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The version of every shop order valid at the end of 2025-06-30."""
    return history.orders_as_of(_wh(spark, folder).src.order_extracts, AS_OF_INSTANT)


def daily_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per status at the midnight ending each day of 2023-2025."""
    return history.daily_status_counts_from_log(_wh(spark, folder).src.order_extracts, *STATUS_DAYS)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between consecutive order statuses, with the median hours they took."""
    return history.status_transitions(_wh(spark, folder).order_snapshot)


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Month-end movement of shop customers between RFM segments."""
    w = _wh(spark, folder)
    return history.segment_migration(spark, w.dim_customers, w.fact_orders, *MIGRATION_MONTHS)


def late_extract_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Extract rows that a strict change-time mark would miss."""
    src = _wh(spark, folder).src
    return history.late_extract_rows(
        {
            "order_extracts": (src.order_extracts, "order_id"),
            "payment_extracts": (src.payment_extracts, "payment_id"),
            "shipment_extracts": (src.shipment_extracts, "shipment_id"),
            "return_extracts": (src.return_extracts, "return_id"),
        }
    )


def lookback_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Result of a run-by-run load with a two-hour lookback, flagging rows it still misses."""
    h = history
    ex = _wh(spark, folder).src.order_extracts
    loaded = h.lookback_incremental_load(ex, LOOKBACK)
    return h.lookback_missed(loaded, h.order_current_state(ex))


def refund_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Payments that ended refunded or failed, with their order's status and total."""
    w = _wh(spark, folder)
    pay = current_versions(w.payment_snapshot).select(
        "payment_id", "order_id", trim_spaces("status").alias("payment_status"), "amount"
    ).where(F.col("payment_status").isin("REFUNDED", "FAILED"))
    orders = history.order_current_state(w.src.order_extracts).select(
        "order_id", trim_spaces("status").alias("order_status"), F.col("total_amount").alias("order_total")
    )
    return pay.join(orders, "order_id", "left").select(
        "payment_id", "order_id", "payment_status", F.col("amount").cast("decimal(18,2)"),
        "order_status", F.col("order_total").cast("decimal(18,2)"),
    )


# ------------------------------------------------------------------ basket



def top_basket_products(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty basket products in the most lines."""
    src = _wh(spark, folder).src
    return basket.top_basket_products(src.basket_lines, src.basket_products)


def product_reorder_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of basket lines that were reorders, per product and department."""
    src = _wh(spark, folder).src
    return basket.product_reorder_rates(src.basket_lines, src.basket_products)


def basket_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Ordering rhythm and basket size of every basket user."""
    src = _wh(spark, folder).src
    return basket.basket_user_profiles(src.basket_orders, src.basket_lines)


def approx_product_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct basket users per product (HLL sketches)."""
    src = _wh(spark, folder).src
    return basket.approx_product_reach(src.basket_lines, src.basket_orders)


def approx_daily_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers ordering each day (HLL sketches)."""
    cur = history.order_current_state(_wh(spark, folder).src.order_extracts)
    return basket.approx_daily_customers(cur)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per month."""
    cur = history.order_current_state(_wh(spark, folder).src.order_extracts)
    return basket.approx_order_value_quantiles(cur)


def reorder_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Reorder scores for held-out train-set users from a model learned on the others."""
    src = _wh(spark, folder).src
    return basket.reorder_prediction(src.basket_orders, src.basket_lines)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Basket products that share a thousandth of all baskets or more, with support, confidence and lift."""
    src = _wh(spark, folder).src
    return basket.products_bought_together(src.basket_lines, src.basket_products)


def repurchase_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each shop customer is to order again in the last quarter of 2025, learned from the quarters before."""
    return retention.repurchase_prediction(history.order_current_state(_wh(spark, folder).src.order_extracts), NEXT_QUARTER)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units that each shop category will sell per week from 2025-09-29 on, learned from the weeks before, beside those sold."""
    w = _wh(spark, folder)
    sales = store(spark, forecast.weekly_units(w.fact_order_items, w.fact_orders, w.dim_products), "weekly_units")
    categories = w.dim_products.where(F.col("_source_system") == SHOP).select("category_name")
    return forecast.demand_forecast(sales, categories, FORECAST_START)


# ------------------------------------------------------- incremental loads

NEXT_QUARTER = dt.date(2025, 10, 1)
FORECAST_START = dt.date(2025, 9, 29)
REDONE_YEAR = 2024

MARK_LOADED_BEFORE = dt.datetime(2025, 7, 1)
CUSTOMER_MARK = dt.datetime(2025, 7, 1)
PRODUCT_MARK = dt.datetime(2025, 1, 1)
UPSERT_SPLIT = dt.datetime(2025, 1, 1)
RESUME_STOP = dt.datetime(2025, 1, 1)
FIRST_REFRESH = dt.datetime(2025, 1, 1)
REFRESHES = (dt.datetime(2024, 12, 31), dt.datetime(2025, 12, 31))  # and one that takes all that came later



def _store_fn(spark: SparkSession):
    return loads.stored(spark, lambda name: new_work_dir(spark, name))


def high_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Load mark of each bronze table after loading rows changed before 2025-07-01."""
    src = _wh(spark, folder).src
    tables = {t: src.table(t) for t in ("shop_customers", "shop_products", "order_lines", "shop_categories", "shop_suppliers")}
    return loads.load_marks(tables, MARK_LOADED_BEFORE)


def changed_since(spark: SparkSession, folder: str) -> DataFrame:
    """Customer images changed after the 2025-07-01 mark, for the next load."""
    return loads.customer_changes(_wh(spark, folder).src.shop_customers, CUSTOMER_MARK)


def products_to_reprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Products to rebuild because they, their category or their supplier changed after 2025-01-01."""
    src = _wh(spark, folder).src
    return pick_products(src.shop_products, src.shop_categories, src.shop_suppliers, PRODUCT_MARK)


def keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Customer images after 2025-01-01 merged into the table as of then, then replayed."""
    return loads.merge_customers(_store_fn(spark), _wh(spark, folder).src.shop_customers, UPSERT_SPLIT)


def order_snapshot_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Order history built in two runs split at 2025-01-01, with the second run replayed."""
    return loads.resume_snapshot(_store_fn(spark), "orders", _wh(spark, folder).src.order_extracts, RESUME_STOP)


def payment_snapshot_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Payment history built step by step from stored state, in run order."""
    history = loads.snapshot_by_runs(new_work_dir(spark, "payments_by_run"), "payments", _wh(spark, folder).src.payment_extracts)
    return store(spark, history, "payment_snapshot_by_run")


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """A first full run, then one incremental run; returns the row count of every table of the last run."""
    root = new_work_dir(spark, "refresh")
    last = scheduled.run_schedule(spark, folder, root, _run_times(spark, folder, FIRST_REFRESH))
    return scheduled.run_summary(spark, last)


def backfill_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The shop's facts stored by order year, oldest first, and one year loaded again; rows and amounts per fact and year."""
    w = _wh(spark, folder)
    w.__dict__["order_snapshot"] = store(spark, w.order_snapshot, "backfill_order_snapshot")  # two tables follow from it
    years = store(spark, backfill.order_years(w.fact_orders), "order_years")
    facts = {name: backfill.store_by_year(getattr(w, name), years, new_work_dir(spark, f"dated_{name}")) for name in backfill.FACTS}
    root = new_work_dir(spark, "facts_by_year")
    backfill.backfill(facts, years, root)
    backfill.backfill(facts, years, root, only=[REDONE_YEAR])
    return backfill.year_totals(spark, root)


def _run_times(spark: SparkSession, folder: str, *times: dt.datetime) -> list[dt.datetime]:
    """The times, and one after the newest change if that is later."""
    newest = scheduled.newest_change(spark, folder)
    # Run folders are named by the second.
    return [*times, newest.replace(microsecond=0) + dt.timedelta(seconds=1)] if newest and newest > times[-1] else list(times)


def refresh_equivalence(spark: SparkSession, folder: str) -> DataFrame:
    """Three scheduled refreshes over the same stored tables, held against a rebuild from the source, table by table."""
    root = new_work_dir(spark, "refreshes")
    last = scheduled.run_schedule(spark, folder, root, _run_times(spark, folder, *REFRESHES), as_of=RFM_AS_OF)
    rebuilt = _wh(spark, folder)
    for name in SHARED_BY_CHECKS:  # most tables follow from them
        rebuilt.__dict__[name] = store(spark, getattr(rebuilt, name), f"rebuilt_{name}")
    return store(spark, scheduled.equivalence(spark, last, rebuilt, RFM_AS_OF), "refresh_equivalence")


# ------------------------------------------------------------ more marts


def return_reason_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Returns per month and reason with the approved share."""
    return marts.return_reason_trend(_wh(spark, folder).fact_returns)


def carrier_transit_times(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from in transit to delivered per delivering carrier and month."""
    return marts.carrier_transit_times(_wh(spark, folder).fact_shipment_history)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Shop customers by first-order month and how many order again later."""
    return marts.customer_cohort_retention(_wh(spark, folder).fact_orders)
