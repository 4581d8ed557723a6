"""Bronze layer: source rows renamed, cast and stamped with audit columns.

Shop tables load incrementally (change filter + keyed upsert); basket files are
static exports and are overwritten on every load, never appended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import BASKET, MONEY, SHOP, audit_columns, ts_lit
from shelfwise.operators.incremental import changed_since, latest_image, upsert
from shelfwise.sources.tables import overwrite

# ---------------------------------------------------------------- shop, keyed


def bronze_categories(src: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Shop categories as stored, with bronze audit columns."""
    return src.select("category_id", "category_name", "parent_category_id").withColumns(
        audit_columns("bronze", run_ts, SHOP)
    )


def bronze_suppliers(src: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Shop suppliers as stored, with bronze audit columns."""
    return src.select(
        "supplier_id", "supplier_name", "contact_email", "contact_phone", "country"
    ).withColumns(audit_columns("bronze", run_ts, SHOP))


def bronze_warehouses(src: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Shop warehouses as stored, with bronze audit columns."""
    return src.select("warehouse_id", "warehouse_name", "location", "capacity").withColumns(
        audit_columns("bronze", run_ts, SHOP)
    )


def bronze_employees(src: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Shop employees with the email column renamed, and bronze audit columns."""
    return src.select(
        "employee_id", "first_name", "last_name", F.col("email").alias("employee_email"), "hire_date", "warehouse_id"
    ).withColumns(audit_columns("bronze", run_ts, SHOP))


def bronze_customers(src: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Latest image per customer, contact columns renamed, flag stored as text."""
    latest = latest_image(src, ["customer_id"], "updated_at")
    return latest.select(
        "customer_id",
        "first_name",
        "last_name",
        F.col("email").alias("customer_email"),
        F.col("phone").alias("customer_phone"),
        F.col("address").alias("customer_address"),
        "loyalty_tier",
        "valid_from",
        "valid_to",
        F.col("is_current").cast("string").alias("is_current"),
    ).withColumns(audit_columns("bronze", run_ts, SHOP))


def bronze_products(src: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Latest row per product with price as money and the flag as text."""
    latest = latest_image(src, ["product_id"], "updated_at")
    return latest.select(
        "product_id",
        "product_name",
        "category_id",
        "supplier_id",
        F.col("price").cast(MONEY).alias("price"),
        "valid_from",
        "valid_to",
        F.col("is_current").cast("string").alias("is_current"),
    ).withColumns(audit_columns("bronze", run_ts, SHOP))


def bronze_order_lines(src: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Every order line, repeats kept, money as decimal(18,2)."""
    return src.select(
        "order_id",
        "product_id",
        F.col("quantity").cast("int").alias("quantity"),
        F.col("unit_price").cast(MONEY).alias("unit_price"),
        F.col("subtotal").cast(MONEY).alias("subtotal"),
    ).withColumns(audit_columns("bronze", run_ts, SHOP))


KEYED_LOADS = {
    "categories": (bronze_categories, ["category_id"]),
    "suppliers": (bronze_suppliers, ["supplier_id"]),
    "warehouses": (bronze_warehouses, ["warehouse_id"]),
    "employees": (bronze_employees, ["employee_id"]),
    "customers": (bronze_customers, ["customer_id"]),
    "products": (bronze_products, ["product_id"]),
}


def load_keyed(
    name: str,
    target: DataFrame | None,
    src: DataFrame,
    run_ts: dt.datetime,
    mark: dt.datetime | None,
) -> DataFrame:
    """Incremental keyed load: rows changed after ``mark``, upserted on the key."""
    build, keys = KEYED_LOADS[name]
    batch = build(changed_since(src, "updated_at", mark), run_ts)
    return upsert(target, batch, keys)


def load_order_lines(
    target: DataFrame | None, src: DataFrame, run_ts: dt.datetime, mark: dt.datetime | None
) -> DataFrame:
    """Replace all lines of every (order, product) pair touched after ``mark``.

    Lines have no key, so a changed pair is deleted and all of its current
    source lines are inserted again; the result equals a full load.
    """
    if target is None or mark is None:
        return bronze_order_lines(src, run_ts)
    pairs = changed_since(src, "updated_at", mark).select("order_id", "product_id").distinct()
    batch = bronze_order_lines(src.join(pairs, ["order_id", "product_id"], "left_semi"), run_ts)
    return upsert(target, batch, ["order_id", "product_id"])


# ------------------------------------------------------- shop, from snapshots

SNAPSHOT_RENAMES = {
    "orders": [
        ("order_id", "order_id"),
        ("customer_id", "customer_id"),
        ("order_date", "order_created_at"),
        ("status", "order_status"),
        ("total_amount", "total_amount"),
    ],
    "payments": [
        ("payment_id", "payment_id"),
        ("order_id", "order_id"),
        ("payment_method", "payment_method"),
        ("amount", "payment_amount"),
        ("payment_date", "payment_created_at"),
        ("status", "payment_status"),
    ],
    "shipments": [
        ("shipment_id", "shipment_id"),
        ("order_id", "order_id"),
        ("warehouse_id", "warehouse_id"),
        ("shipment_date", "shipment_date"),
        ("carrier", "carrier"),
        ("status", "shipment_status"),
    ],
    "returns": [
        ("return_id", "return_id"),
        ("order_id", "order_id"),
        ("customer_id", "customer_id"),
        ("return_date", "return_date"),
        ("reason", "return_reason"),
        ("status", "return_status"),
    ],
}

MONEY_COLUMNS = {"total_amount", "payment_amount"}


def bronze_versions(entity: str, history: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Snapshot versions with business renames, money cast and audit columns."""
    cols = []
    for src, dst in SNAPSHOT_RENAMES[entity]:
        c = F.col(src)
        if dst in MONEY_COLUMNS:
            c = c.cast(MONEY)
        cols.append(c.alias(dst))
    return history.select(
        *cols, "scd_id", "scd_updated_at", "valid_from", "valid_to"
    ).withColumns(audit_columns("bronze", run_ts, SHOP))


def versions_changed_since(history: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Versions opened *or closed* after ``mark``, so closures reach bronze too."""
    changed_at = F.greatest(F.col("valid_from"), F.col("valid_to"))
    if mark is None:
        return history
    return history.where(changed_at > ts_lit(mark))


def load_versions(
    entity: str,
    target: DataFrame | None,
    history: DataFrame,
    run_ts: dt.datetime,
    mark: dt.datetime | None,
) -> DataFrame:
    """Incremental copy of snapshot versions into bronze, upserted on scd_id.

    A version that had ended by the mark never changes again, so only the others are looked up.
    """
    batch = bronze_versions(entity, versions_changed_since(history, mark), run_ts)
    if target is None or mark is None:
        return upsert(target, batch, ["scd_id"])
    ended = F.coalesce(F.col("valid_to") <= ts_lit(mark), F.lit(False))
    return target.where(ended).unionByName(upsert(target.where(~ended), batch, ["scd_id"]))


# -------------------------------------------------------------------- basket


def bronze_basket_orders(src: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Basket orders as exported, with bronze audit columns."""
    return src.select(
        "order_id",
        "user_id",
        "eval_set",
        "order_number",
        "order_day_of_week",
        "order_hour_of_day",
        "days_since_prior_order",
    ).withColumns(audit_columns("bronze", run_ts, BASKET))


def bronze_basket_products(src: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Basket products (ids and names) as exported, with bronze audit columns."""
    return src.select("product_id", "product_name", "aisle_id", "department_id").withColumns(
        audit_columns("bronze", run_ts, BASKET)
    )


def bronze_basket_aisles(products: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Aisle lookup: distinct (aisle_id, aisle_name) pairs of the product file."""
    return products.select("aisle_id", "aisle_name").distinct().withColumns(
        audit_columns("bronze", run_ts, BASKET)
    )


def bronze_basket_departments(products: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Department lookup: distinct (department_id, department_name) pairs."""
    return products.select("department_id", "department_name").distinct().withColumns(
        audit_columns("bronze", run_ts, BASKET)
    )


BASKET_SPLITS = ("prior", "train")


def bronze_basket_lines(lines: DataFrame, orders: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Lines of 'prior' and 'train' orders, tagged with their split name.

    The order side carries one small column pair per order, so the join
    shuffles both sides on order_id (or broadcasts when AQE measures the order
    side as small); lines of other evaluation sets go to neither split.
    """
    split = orders.where(F.col("eval_set").isin(*BASKET_SPLITS)).select(
        "order_id", F.col("eval_set").alias("split_name")
    )
    return lines.join(split, "order_id").select(
        "split_name", "order_id", "product_id", "add_to_cart_order", "reordered"
    ).withColumns(audit_columns("bronze", run_ts, BASKET))


def write_basket_lines(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the prior and train lines, a folder for each split, in one pass; returns them as stored."""
    overwrite(df, folder, partition_by=["split_name"])
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(df.columns)
