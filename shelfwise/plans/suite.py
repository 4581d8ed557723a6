"""The quality suite over a full build: what the warehouse promises, as checks.

The promises are few and general, so the checks follow from them by rule:

* a table with one row per key has no NULL and no repeated key (``KEYS``);
* a fact's surrogate key leads to a row of its dimension (``REFERENCES``);
* versions of one entity don't overlap (``HISTORIES``);
* a rate lies between 0 and 1 (``RATES``);
* source tables always say which record a row is about and when it changed
  (``SOURCE_REQUIRED``), and most hold a record once (``SOURCE_KEYS``);
* source columns keep their domains, bounds and row rules, lead to a parent, and
  are fresh, which :mod:`shelfwise.plans.quality` declares for its own reports as well.

Every failure is counted; one failing row is kept as an example.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import checks

# Key column of each table with one row per key, and how grave a repeated key is.
# Shop lines have no key of their own: a line that was sent twice repeats its key.
KEYS = [
    ("dim_date", "date_id", "error"),
    ("dim_customers", "customer_sk", "error"),
    ("dim_products", "product_sk", "error"),
    ("dim_suppliers", "supplier_sk", "error"),
    ("dim_warehouses", "warehouse_sk", "error"),
    ("dim_employees", "employee_sk", "error"),
    ("fact_orders", "order_sk", "error"),
    ("fact_order_items", "order_item_sk", "warn"),
    ("fact_payments", "payment_sk", "error"),
    ("fact_shipments", "shipment_sk", "error"),
    ("fact_returns", "return_sk", "error"),
    ("sales_daily", "date_id", "error"),
    ("product_performance", "product_sk", "error"),
]

# (fact, key, table that holds the key). Sources name customers, orders and products that never existed.
REFERENCES = [
    ("fact_orders", "customer_sk", "dim_customers"),
    ("fact_order_items", "order_sk", "fact_orders"),
    ("fact_order_items", "product_sk", "dim_products"),
    ("fact_payments", "order_sk", "fact_orders"),
    ("fact_shipments", "order_sk", "fact_orders"),
    ("fact_returns", "order_sk", "fact_orders"),
    ("fact_shipments", "warehouse_sk", "dim_warehouses"),
    ("dim_employees", "warehouse_sk", "dim_warehouses"),
]

# Columns that sources always fill.
SOURCE_REQUIRED = {
    "shop_categories": ["category_id", "updated_at"],
    "shop_suppliers": ["supplier_id", "updated_at"],
    "shop_warehouses": ["warehouse_id", "updated_at"],
    "shop_employees": ["employee_id", "updated_at"],
    "shop_customers": ["customer_id", "updated_at"],
    "shop_products": ["product_id", "updated_at"],
    "order_lines": ["order_id", "product_id", "updated_at"],
    "order_extracts": ["order_id", "updated_at", "extracted_at"],
    "payment_extracts": ["payment_id", "updated_at", "extracted_at"],
    "shipment_extracts": ["shipment_id", "updated_at", "extracted_at"],
    "return_extracts": ["return_id", "updated_at", "extracted_at"],
    "basket_orders": ["order_id", "user_id", "eval_set", "order_number", "order_day_of_week", "order_hour_of_day"],
    "basket_lines": ["order_id", "product_id", "add_to_cart_order", "reordered"],
    "basket_products": ["product_id", "aisle_id", "aisle_name", "department_id", "department_name"],
}

# Source tables that hold every record once, by their first required column.
SOURCE_KEYS = [
    "shop_categories", "shop_suppliers", "shop_warehouses", "shop_employees", "shop_products", "basket_orders", "basket_products",
]

HISTORIES = [
    ("order_snapshot", "order_id"),
    ("payment_snapshot", "payment_id"),
    ("shipment_snapshot", "shipment_id"),
    ("return_snapshot", "return_id"),
]

RATES = [
    ("sales_by_category", "return_rate"),
    ("payment_summary", "success_rate"),
    ("payment_summary", "failure_rate"),
    ("returns_by_product", "return_rate"),
]


@dataclass(frozen=True)
class Check:
    """``failing`` is either the failing rows themselves or a predicate on the rows of ``table``."""

    table: str
    name: str
    severity: str
    failing: DataFrame | Column
    scope: str | None = None


def warehouse_checks(wh) -> list[Check]:
    """The promises about built tables; ``wh`` has each table as an attribute."""
    out = []
    for table, key, severity in KEYS:
        out.append(Check(table, f"not_null({key})", "error", F.col(key).isNull()))
        out.append(Check(table, f"unique({key})", severity, checks.unique(getattr(wh, table), [key])))
    for table, key, parent in REFERENCES:
        # Few distinct keys are joined, not every row; each orphan counts with all its rows.
        held = getattr(wh, table).groupBy(key).agg(F.count("*").alias("rows"))
        orphans = checks.relationships(held, key, getattr(wh, parent).select(key).distinct(), key)
        out.append(Check(table, f"has_parent({key})", "warn", orphans))
    for table, key in HISTORIES:
        out.append(Check(table, "versions_apart", "error", checks.exclusive_ranges(getattr(wh, table), "valid_from", "valid_to", [key])))
    for table, rate in RATES:
        out.append(Check(table, f"between_0_and_1({rate})", "error", ~F.col(rate).between(0, 1)))
    return out


def source_checks(src, domains: list, bounds: list, rules: list) -> list[Check]:
    """The promises about sources. Faults in their values are known and only reported; a NULL passes there."""
    out = [Check(t, f"not_null({c})", "error", F.col(c).isNull()) for t, columns in SOURCE_REQUIRED.items() for c in columns]
    for table in SOURCE_KEYS:
        key = SOURCE_REQUIRED[table][0]
        out.append(Check(table, f"unique({key})", "error", checks.unique(src.table(table), [key])))
    out += [Check(t, f"accepted_values({c})", "warn", ~F.col(c).isin(*values)) for t, c, values in domains]
    for table, column, low, high, _ in bounds:
        outside = F.col(column) < low if high is None else ~F.col(column).between(low, high)
        out.append(Check(table, f"range({column})", "warn", outside, f"{column} IS NOT NULL"))
    return out + [Check(t, f"holds({rule})", "warn", ~F.expr(predicate)) for t, rule, predicate in rules]


def run(suite: list[Check], tables) -> DataFrame:
    """One row per check with its failures and status; ``tables(name)`` gives a table's rows.

    All predicates on one table are tested in a single scan of it.
    """
    parts, by_table = [], {}
    for c in suite:
        if isinstance(c.failing, Column):
            by_table.setdefault(c.table, []).append(c)
            continue
        times = F.col("rows") if "rows" in c.failing.columns else F.lit(1)
        counted = c.failing.agg(F.coalesce(F.sum(times), F.lit(0)).alias("failures"), F.min(F.to_json(F.struct("*"))).alias("example"))
        parts.append(_summary(counted.select(F.struct(*_labels(c), "failures", "example").alias("r"))))
    for table, held in by_table.items():
        sums = []
        for i, c in enumerate(held):
            hit = F.coalesce(c.failing & F.expr(c.scope or "true"), F.lit(False))
            sums += [F.count_if(hit).alias(f"n{i}"), F.min(F.when(hit, F.to_json(F.struct("*")))).alias(f"e{i}")]
        rows = [F.struct(*_labels(c), F.col(f"n{i}").alias("failures"), F.col(f"e{i}").alias("example")) for i, c in enumerate(held)]
        parts.append(_summary(tables(table).agg(*sums).select(F.explode(F.array(*rows)).alias("r"))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")))


def counted(rows: DataFrame, name: str, severity: str) -> DataFrame:
    """Checks that were counted elsewhere (``table_name``, ``detail``, ``failures``), as rows of the report."""
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit(severity))
    return rows.select(
        "table_name", F.format_string(f"{name}(%s)", "detail").alias("check_name"), F.lit(severity).alias("severity"),
        F.lit(None).cast("string").alias("scope"), F.lit(1).alias("row_limit"), F.col("failures").cast("bigint").alias("failures"),
        F.lit(None).cast("string").alias("example"), status.alias("status"),
    )


def _labels(c: Check) -> list[Column]:
    named = {"table_name": c.table, "check_name": c.name, "severity": c.severity, "scope": c.scope}
    return [F.lit(v).cast("string").alias(k) for k, v in named.items()] + [F.lit(1).alias("row_limit")]


def _summary(rows: DataFrame) -> DataFrame:
    return rows.select("r.*").withColumn("failures", F.col("failures").cast("bigint"))
