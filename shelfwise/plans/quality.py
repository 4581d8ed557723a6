"""The declared quality suite over the source feeds and the warehouse tables.

Every report here is built from the generic checks in
:mod:`shelfwise.operators.checks`; only counts and small summaries leave the
executors.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import SHOP
from shelfwise.operators import checks
from shelfwise.plans import suite
from shelfwise.sources.tables import SCHEMAS, SOURCE_TABLES, Sources


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# Columns that may be NULL by design: a top-level category has no parent, an
# open record has no end, and a first basket order has no prior order.
OPTIONAL_COLUMNS = {"parent_category_id", "valid_to", "days_since_prior_order"}


def not_null_violations(src: Sources) -> DataFrame:
    """NULL counts of the required columns of every source table (one scan each)."""
    parts = []
    for table in SOURCE_TABLES:
        cols = [c for c in SCHEMAS[table].fieldNames() if c not in OPTIONAL_COLUMNS]
        counts = checks.null_counts(src.table(table), cols)
        parts.append(counts.select(F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")))
    return _union(parts).where(F.col("null_rows") > 0)


# Extract logs keyed by entity id and ordered by extract run.
EXTRACT_KEYS = {
    "order_extracts": "order_id",
    "payment_extracts": "payment_id",
    "shipment_extracts": "shipment_id",
    "return_extracts": "return_id",
}


def latest_rows(df: DataFrame, key: str, time_column: str) -> DataFrame:
    """Distinct rows at the greatest time of each key (copies count once).

    Copies are merged first (map-side partial aggregation), so the window over
    a key sees each distinct image once.
    """
    w = Window.partitionBy(key)
    return (
        df.distinct()
        .withColumn("_t", F.max(time_column).over(w))
        .where(F.col(time_column) == F.col("_t"))
        .drop("_t")
        .distinct()
    )


def current_rows(src: Sources) -> dict[str, DataFrame]:
    """Current rows per shop table: latest image for logs and customers, stored rows otherwise."""
    out = {t: latest_rows(src.table(t), k, "extracted_at") for t, k in EXTRACT_KEYS.items()}
    out["shop_customers"] = latest_rows(src.shop_customers, "customer_id", "updated_at")
    for t in ("shop_categories", "shop_suppliers", "shop_products", "order_lines"):
        out[t] = src.table(t)
    return out


def _key_text(cols: list[str]) -> F.Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def duplicate_keys(src: Sources) -> DataFrame:
    """Repeated keys where one row per key is promised (current rows for logs)."""
    cur = current_rows(src)
    specs = [
        ("shop_customers", cur["shop_customers"], ["customer_id"]),
        ("shop_products", src.shop_products, ["product_id"]),
        ("order_extracts", cur["order_extracts"], ["order_id"]),
        ("basket_orders", src.basket_orders, ["order_id"]),
        ("basket_lines", src.basket_lines, ["order_id", "product_id"]),
    ]
    parts = [
        checks.unique(df, cols).select(
            F.lit(name).alias("table_name"), _key_text(cols).alias("key_text"), F.col("occurrences").cast("bigint")
        )
        for name, df, cols in specs
    ]
    return _union(parts)


# Declared domains of enumerated columns (compared exactly, case and spaces count).
DOMAINS = [
    ("shop_customers", "loyalty_tier", ["Bronze", "Silver", "Gold", "Platinum"]),
    ("order_extracts", "status", ["PENDING", "PROCESSING", "SHIPPED", "DELIVERED", "CANCELLED"]),
    ("payment_extracts", "payment_method", ["CREDIT_CARD", "PAYPAL", "BANK_TRANSFER", "COD"]),
    ("payment_extracts", "status", ["SUCCESS", "FAILED", "REFUNDED"]),
    ("shipment_extracts", "carrier", ["FedEx", "UPS", "DHL", "USPS"]),
    ("shipment_extracts", "status", ["IN_TRANSIT", "DELIVERED"]),
    ("return_extracts", "reason", ["DEFECTIVE", "WRONG_ITEM", "NOT_AS_EXPECTED", "CHANGED_MIND"]),
    ("return_extracts", "status", ["PENDING", "APPROVED", "REJECTED"]),
    ("basket_orders", "eval_set", ["prior", "train", "test"]),
    ("basket_lines", "reordered", [0, 1]),
]


def accepted_values_violations(src: Sources) -> DataFrame:
    """Values outside each declared domain, counted per value."""
    parts = []
    for table, column, values in DOMAINS:
        bad = checks.accepted_values(src.table(table), column, values)
        parts.append(
            bad.groupBy(F.col(column).cast("string").alias("bad_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "bad_value", "rows")
        )
    return _union(parts)


# Foreign keys: (child table, column, parent table). Parents are known by the keys below.
SHOP_REFERENCES = [
    ("shop_categories", "parent_category_id", "shop_categories"),
    ("shop_products", "category_id", "shop_categories"),
    ("shop_products", "supplier_id", "shop_suppliers"),
    ("order_extracts", "customer_id", "shop_customers"),
    ("order_lines", "order_id", "order_extracts"),
    ("order_lines", "product_id", "shop_products"),
    ("payment_extracts", "order_id", "order_extracts"),
    ("shipment_extracts", "order_id", "order_extracts"),
    ("return_extracts", "order_id", "order_extracts"),
    ("return_extracts", "customer_id", "shop_customers"),
]
OTHER_REFERENCES = [
    ("shop_employees", "warehouse_id", "shop_warehouses"),
    ("shipment_extracts", "warehouse_id", "shop_warehouses"),
    ("basket_lines", "order_id", "basket_orders"),
    ("basket_lines", "product_id", "basket_products"),
]
PRIMARY_KEYS = {
    "shop_categories": "category_id",
    "shop_suppliers": "supplier_id",
    "shop_customers": "customer_id",
    "shop_products": "product_id",
    "order_extracts": "order_id",
    "payment_extracts": "payment_id",
    "shipment_extracts": "shipment_id",
    "return_extracts": "return_id",
}
PARENT_KEYS = PRIMARY_KEYS | {"shop_warehouses": "warehouse_id", "basket_orders": "order_id", "basket_products": "product_id"}


def key_uses(rows, references: list, primary: dict[str, str], once: dict[str, str]) -> DataFrame:
    """How often every id is a key of its table and how often each foreign key names it.

    ``rows(table)`` gives a table's rows. Every table is scanned once and gives
    its ids together: tagged with the table that they identify and with the
    column that they stand in, both as small numbers. One grouping then counts all columns at once.
    Columns named in ``once`` (table to its own key) count an id once per own
    key. Returns ``parent``, ``id``, ``held`` and a count ``r0``, ``r1``... for
    each of ``references``.
    """
    parents = list(dict.fromkeys([*primary, *(parent for _, _, parent in references)]))
    # Few references share a parent. Each gets a place among those of its parent, so that what is kept of an id is small.
    places = [sum(parent == p for _, _, p in references[:i]) for i, (_, _, parent) in enumerate(references)]
    parts = []
    for table in dict.fromkeys([*primary, *(t for t, _, _ in references)]):
        uses = [(table, primary[table], None)] if table in primary else []
        uses += [(parent, c, place) for (t, c, parent), place in zip(references, places) if t == table]
        tagged = [
            F.struct(F.lit(parents.index(parent)).alias("parent"), F.col(c).cast("long").alias("id"), F.lit(place).cast("int").alias("place"))
            for parent, c, place in uses
        ]
        own = [F.col(once[table]).alias("own")] if table in once else []
        ids = rows(table).select(*own, F.inline(F.array(*tagged))).where("id IS NOT NULL OR place IS NULL")
        parts.append((ids.distinct() if own else ids).select("parent", "id", "place"))
    counts = [F.count_if(F.col("place") == i).alias(f"n{i}") for i in range(max(places) + 1)]
    counted = _union(parts).groupBy("parent", "id").agg(F.count_if(F.col("place").isNull()).alias("held"), *counts)
    named = [
        F.when(F.col("parent") == parents.index(parent), F.col(f"n{place}")).otherwise(0).alias(f"r{i}")
        for i, ((_, _, parent), place) in enumerate(zip(references, places))
    ]
    return counted.select(F.elt(F.col("parent") + 1, *[F.lit(p) for p in parents]).alias("parent"), "id", "held", *named)


def reference_counts(src: Sources) -> DataFrame:
    """Rows without a parent for every foreign key of the sources: ``table_name``, ``detail`` (the column), ``failures``."""
    references = SHOP_REFERENCES + OTHER_REFERENCES
    uses = key_uses(src.table, references, {p: PARENT_KEYS[p] for _, _, p in references}, EXTRACT_KEYS)
    orphans = uses.where("held = 0 AND id IS NOT NULL").agg(
        *[F.coalesce(F.sum(f"r{i}"), F.lit(0)).alias(f"r{i}") for i in range(len(references))]
    )
    return orphans.select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("detail"), F.col(f"r{i}").alias("failures"))
        for i, (t, c, _) in enumerate(references)
    ])))


def orphan_references(src: Sources) -> DataFrame:
    """Non-NULL foreign keys without a parent, per relation and value.

    Extract logs repeat their records; a record counts once for each value that it names.
    """
    references = SHOP_REFERENCES + OTHER_REFERENCES
    parents = {parent: PARENT_KEYS[parent] for _, _, parent in references}
    orphans = key_uses(src.table, references, parents, EXTRACT_KEYS).where("held = 0 AND id IS NOT NULL")
    counts = [
        F.struct(F.lit(f"{t}.{c}").alias("relation"), F.col("id").alias("orphan_id"), F.col(f"r{i}").alias("child_rows"))
        for i, (t, c, _) in enumerate(references)
    ]
    return orphans.select(F.inline(F.array(*counts))).where("child_rows > 0")


# Row rules: (table, rule text, predicate). A NULL operand passes.
ROW_RULES = [
    ("shop_products", "price >= 0", "price >= 0"),
    ("order_extracts", "total_amount >= 0", "total_amount >= 0"),
    ("order_lines", "unit_price >= 0", "unit_price >= 0"),
    ("order_lines", "subtotal >= 0", "subtotal >= 0"),
    ("payment_extracts", "amount >= 0", "amount >= 0"),
    ("basket_products", "aisle_name != ''", "aisle_name != ''"),
    ("basket_products", "department_name != ''", "department_name != ''"),
    ("order_extracts", "updated_at <= extracted_at", "updated_at <= extracted_at"),
    ("payment_extracts", "updated_at <= extracted_at", "updated_at <= extracted_at"),
]


def expression_violations(src: Sources) -> DataFrame:
    """Rows failing each declared row rule, one scan per table."""
    parts = []
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, rule, pred in ROW_RULES:
        by_table.setdefault(table, []).append((rule, pred))
    for table, rules in by_table.items():
        aggs = [F.count_if(F.coalesce(~F.expr(p), F.lit(False))).alias(f"r{i}") for i, (_, p) in enumerate(rules)]
        counts = src.table(table).agg(*aggs)
        stack = ", ".join(f"'{r.replace(chr(39), chr(39) * 2)}', r{i}" for i, (r, _) in enumerate(rules))
        parts.append(
            counts.select(F.expr(f"stack({len(rules)}, {stack}) as (rule, failing_rows)")).select(
                F.lit(table).alias("table_name"), "rule", F.col("failing_rows").cast("bigint")
            )
        )
    return _union(parts).where(F.col("failing_rows") > 0)


# Inclusive bounds: (table, column, low, high, key columns).
BOUNDS = [
    ("basket_orders", "order_day_of_week", 0, 6, ["order_id"]),
    ("basket_orders", "order_hour_of_day", 0, 23, ["order_id"]),
    ("basket_orders", "days_since_prior_order", 0, 30, ["order_id"]),
    ("basket_orders", "order_number", 1, None, ["order_id"]),
    ("basket_lines", "add_to_cart_order", 1, None, ["order_id", "product_id"]),
    ("order_lines", "quantity", 1, None, ["order_id", "product_id"]),
]


def range_violations(src: Sources) -> DataFrame:
    """Rows with values outside inclusive bounds, one row per offending row."""
    parts = []
    for table, column, low, high, keys in BOUNDS:
        bad = checks.values_between(src.table(table), column, low, high)
        parts.append(
            bad.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                _key_text(keys).alias("row_key"),
                F.col(column).cast("double").alias("value"),
            )
        )
    return _union(parts)


CALENDAR_DAYS = 3653


def row_count_bounds(src: Sources, calendar: DataFrame) -> DataFrame:
    """Row count of each source table (at least one) and the calendar (exactly 3,653)."""
    parts = [
        checks.row_count_between(src.table(t), low=1).select(F.lit(t).alias("table_name"), "row_count", "passed")
        for t in SOURCE_TABLES
    ]
    parts.append(
        checks.row_count_between(calendar, CALENDAR_DAYS, CALENDAR_DAYS).select(
            F.lit("dim_date").alias("table_name"), "row_count", "passed"
        )
    )
    return _union(parts)


def version_overlaps(histories: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Failing versions of each history: (history, entity_id, valid_from, valid_to)."""
    parts = []
    for name, (history, key) in histories.items():
        bad = checks.exclusive_ranges(history, "valid_from", "valid_to", [key])
        parts.append(
            bad.select(
                F.lit(name).alias("history"),
                F.col(key).cast("bigint").alias("entity_id"),
                "valid_from",
                F.col("_upper").alias("valid_to"),
            )
        )
    return _union(parts)


def order_date_gaps(order_extracts: DataFrame) -> DataFrame:
    """Breaks of more than a day between neighbouring order dates."""
    return checks.date_gaps(order_extracts, "order_date")


def reconcile_counts(src: Sources, bronze_tables: dict[str, DataFrame]) -> DataFrame:
    """Source against bronze row counts for the five reconciled tables.

    Lines, customers and products must match exactly; orders and payments
    keep one row per version in bronze, so they fail only when the source has
    more entities than bronze has versions.
    """
    specs = [
        ("order_lines", src.order_lines.agg(F.count(F.lit(1)).alias("n")), True, "raw lines against bronze lines"),
        ("customers", src.shop_customers.agg(F.count_distinct("customer_id").alias("n")), True, "distinct customers against bronze rows"),
        ("products", src.shop_products.agg(F.count_distinct("product_id").alias("n")), True, "distinct products against bronze rows"),
        ("orders", src.order_extracts.agg(F.count_distinct("order_id").alias("n")), False, "distinct orders against bronze versions"),
        ("payments", src.payment_extracts.agg(F.count_distinct("payment_id").alias("n")), False, "distinct payments against bronze versions"),
    ]
    parts = []
    for name, source_count, exact, note in specs:
        b = bronze_tables[name].agg(F.count(F.lit(1)).alias("b"))
        j = source_count.crossJoin(b)
        passed = (F.col("n") == F.col("b")) if exact else (F.col("n") <= F.col("b"))
        parts.append(
            j.select(
                F.lit(name).alias("table_name"),
                F.col("n").cast("bigint").alias("source_count"),
                F.col("b").cast("bigint").alias("bronze_count"),
                (F.col("n") - F.col("b")).cast("bigint").alias("difference"),
                passed.alias("passed"),
                F.lit(note).alias("note"),
            )
        )
    return _union(parts)


def order_total_mismatches(fact_orders: DataFrame, fact_order_items: DataFrame, tolerance: str = "0.10") -> DataFrame:
    """Shop orders whose total misses the sum of their lines by more than the tolerance."""
    shop = F.col("_source_system") == "shop"
    lines = fact_order_items.where(shop).groupBy("order_sk").agg(F.sum("total_price").alias("lt"))
    orders = fact_orders.where(shop).select("order_sk", "natural_order_id", "total_amount")
    j = orders.join(lines, "order_sk", "left")
    line_total = F.coalesce(F.col("lt"), F.lit(0)).cast("decimal(28,2)")
    diff = (F.coalesce(F.col("total_amount"), F.lit(0)) - line_total).cast("decimal(28,2)")
    return j.where(F.abs(diff) > F.lit(tolerance).cast("decimal(28,2)")).select(
        "order_sk", "natural_order_id", F.col("total_amount").cast("decimal(18,2)"),
        line_total.alias("line_total"), diff.alias("difference"),
    )


def returns_not_delivered(fact_returns: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Returns whose order's current status is not DELIVERED. Only shop orders have returns."""
    j = fact_returns.select("return_sk", "natural_return_id", "order_sk").join(
        fact_orders.where(F.col("_source_system") == SHOP).select("order_sk", "natural_order_id", "order_status"), "order_sk"
    )
    delivered = F.coalesce(F.col("order_status") == "DELIVERED", F.lit(False))
    return j.where(~delivered).select("return_sk", "natural_return_id", "natural_order_id", "order_status")


# Freshness limits in hours (warn, error) per shop source table.
FRESHNESS_LIMITS = {
    "shop_employees": (720, 1440),
    "shop_customers": (48, 72),
    "shop_products": (48, 72),
    "order_extracts": (12, 24),
    "payment_extracts": (12, 24),
    "shipment_extracts": (24, 48),
    "return_extracts": (24, 48),
}


def source_freshness(src: Sources, as_of: dt.datetime) -> DataFrame:
    """Age of each shop source's newest change, graded against its limits."""
    parts = [
        checks.freshness(src.table(t), "updated_at", warn, err, as_of).select(
            F.lit(t).alias("table_name"), "newest", F.col("age_hours").cast("bigint"), "status"
        )
        for t, (warn, err) in FRESHNESS_LIMITS.items()
    ]
    return _union(parts)


def key_audit(src: Sources) -> DataFrame:
    """Violations per primary and foreign key constraint on current rows."""
    cur = current_rows(src)
    uses = key_uses(cur.__getitem__, SHOP_REFERENCES, PRIMARY_KEYS, {})
    repeated = F.col("id").isNull() | (F.col("held") > 1)
    orphan = F.col("id").isNotNull() & (F.col("held") == 0)
    constraints = [
        (f"pk:{t}.{key}", "pk", F.when((F.col("parent") == t) & repeated, F.col("held"))) for t, key in PRIMARY_KEYS.items()
    ] + [(f"fk:{t}.{c}", "fk", F.when(orphan, F.col(f"r{i}"))) for i, (t, c, _) in enumerate(SHOP_REFERENCES)]
    sums = uses.agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(f"v{i}") for i, (_, _, v) in enumerate(constraints)])
    rows = [
        F.struct(F.lit(name).alias("constraint_name"), F.lit(kind).alias("kind"), F.col(f"v{i}").cast("long").alias("violations"))
        for i, (name, kind, _) in enumerate(constraints)
    ]
    return sums.select(F.inline(F.array(*rows)))


def snapshot_histories(order_h: DataFrame, payment_h: DataFrame, shipment_h: DataFrame, return_h: DataFrame) -> dict:
    """The four histories keyed by name, with their entity key."""
    return {
        "order_snapshot": (order_h, "order_id"),
        "payment_snapshot": (payment_h, "payment_id"),
        "shipment_snapshot": (shipment_h, "shipment_id"),
        "return_snapshot": (return_h, "return_id"),
    }


def quality_report(src: Sources, warehouse, as_of: dt.datetime) -> DataFrame:
    """Every check of the suite with its failures, severity and status.

    ``error`` fails a run, ``warn`` only reports; ``scope`` says which rows a
    check sees. ``failures`` counts all of them, and ``example`` keeps as many
    failing rows as ``row_limit`` says. Sources must be fresh at ``as_of``. Beside the suite's checks by rule, order
    totals are held against their lines, returns against delivered orders, and
    bronze row counts against the sources.
    """
    reconciled = reconcile_counts(src, {
        "order_lines": warehouse.bronze_order_lines, "customers": warehouse.bronze_customers,
        "products": warehouse.bronze_products, "orders": warehouse.bronze_orders, "payments": warehouse.bronze_payments,
    })
    totals = order_total_mismatches(warehouse.fact_orders, warehouse.fact_order_items)
    returned = returns_not_delivered(warehouse.fact_returns, warehouse.fact_orders)
    checked = [
        *suite.warehouse_checks(warehouse),
        *suite.source_checks(src, DOMAINS, BOUNDS, ROW_RULES),
        suite.Check("fact_orders", "order_total_matches_lines", "warn", totals),
        suite.Check("fact_returns", "returned_orders_are_delivered", "warn", returned),
        suite.Check("bronze", "row_counts_match_source", "error", reconciled.where(~F.col("passed"))),
    ]
    stale = source_freshness(src, as_of).select(
        "table_name", F.lit("updated_at").alias("detail"), F.when(F.col("status") == "pass", 0).otherwise(1).alias("failures")
    )
    report = suite.run(checked, lambda name: src.table(name) if name in SCHEMAS else getattr(warehouse, name))
    return report.unionByName(suite.counted(reference_counts(src), "has_parent", "warn")).unionByName(
        suite.counted(stale, "fresh", "warn")
    )
