"""One scheduled refresh: carry the source changes up to a run time through
snapshots, bronze, silver and gold, starting from the previous run's state.

Each run writes every table under ``<root>/run=<yyyyMMddHHmmss>/`` and writes
its manifest (table marks) last. A run without a manifest never committed: a
restart simply redoes it, overwriting its partial tables, and later runs only
ever read committed runs. Re-running a committed run time returns it as is.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import SHOP, ts_lit
from shelfwise.operators.checks import row_differences
from shelfwise.operators.incremental import changed_since, upsert
from shelfwise.plans import bronze, dimensions, facts
from shelfwise.plans.snapshots import SNAPSHOTS, snapshot_increment
from shelfwise.plans.warehouse import Warehouse
from shelfwise.sources.storage import exists, list_dirs
from shelfwise.sources.tables import BASKET_TABLES, SHOP_TABLES, SITE_TABLES, Sources

MANIFEST = "_manifest"
KEYED = {"categories": "shop_categories", "suppliers": "shop_suppliers",
         "warehouses": "shop_warehouses", "employees": "shop_employees",
         "customers": "shop_customers", "products": "shop_products"}
BASKET_BRONZE = ("bronze_basket_orders", "bronze_basket_products", "bronze_basket_aisles",
                 "bronze_basket_departments", "bronze_basket_lines")
# Silver and gold tables. Those of a step read only sources and tables of the steps before it.
STEPS = (
    ("dim_date", "dim_customers", "dim_products", "dim_suppliers", "dim_warehouses", "dim_employees", "fact_orders",
     "fact_order_items", "fact_payments", "fact_shipments", "fact_returns", "fact_orders_history",
     "fact_payment_history", "fact_shipment_history", "fact_returns_history"),
    ("sales_daily", "sales_by_category", "payment_summary", "product_performance", "returns_by_product",
     "returns_detail", "fulfillment_times"),
    ("category_revenue_share", "category_revenue_trend"),
)
SILVER_GOLD = tuple(t for step in STEPS for t in step)
COMPRESSION = "zstd"  # most of what is stored are keys in hex, which it halves and Spark's default leaves as they are
WRITERS = 4  # tables written side by side, so that small ones don't leave the cluster idle


def committed_runs(spark: SparkSession, root: str) -> list[str]:
    """Run folders under ``root`` that have a manifest, oldest first."""
    names = list_dirs(spark, root)
    return [n for n in names if n.startswith("run=") and exists(spark, os.path.join(root, n, MANIFEST))]


def run_name(run_ts: dt.datetime) -> str:
    """Folder name of the run at ``run_ts``."""
    return "run=" + run_ts.strftime("%Y%m%d%H%M%S")


def _change_time(table: str) -> str:
    return "extracted_at" if table.endswith("_extracts") else "updated_at"


def newest_change(spark: SparkSession, folder: str) -> dt.datetime | None:
    """The latest change or extract run in the shop's tables: a refresh at that time takes all of them."""
    src = Sources(spark, folder)
    newest = [src.table(t).agg(F.max(_change_time(t)).alias("t")) for t in SHOP_TABLES + SITE_TABLES]
    return reduce(DataFrame.unionByName, newest).agg(F.max("t")).first()[0]


def visible_sources(spark: SparkSession, folder: str, run_ts: dt.datetime) -> Sources:
    """Source tables as a run at ``run_ts`` sees them: changes up to that time."""
    src = Sources(spark, folder)
    cut = ts_lit(run_ts)
    for t in SHOP_TABLES + SITE_TABLES:
        src.__dict__[t] = src.table(t).where(F.col(_change_time(t)) <= cut)
    for t in BASKET_TABLES:
        src.__dict__[t] = src.table(t)
    return src


def refresh(
    spark: SparkSession,
    folder: str,
    root: str,
    run_ts: dt.datetime,
    lookback: dt.timedelta | None = None,
    as_of: dt.date | None = None,
) -> str:
    """Run one refresh at ``run_ts`` from the latest committed run before it.

    Customer segments are as of a day, by default that of the run.

    Returns the run folder. ``lookback`` widens every change filter to catch
    rows committed after a later change was already loaded; upserts make the
    re-read rows harmless.
    """
    name = run_name(run_ts)
    out = os.path.join(root, name)
    done = committed_runs(spark, root)
    if name in done:
        return out
    earlier = [r for r in done if r < name]
    prev = os.path.join(root, earlier[-1]) if earlier else None
    marks: dict[str, dt.datetime | None] = {}
    if prev is not None:
        marks = {r["table_name"]: r["mark"] for r in spark.read.parquet(os.path.join(prev, MANIFEST)).collect()}

    def prev_table(table: str) -> DataFrame | None:
        return spark.read.parquet(os.path.join(prev, table)) if prev is not None else None

    def write(df: DataFrame, table: str) -> DataFrame:
        path = os.path.join(out, table)
        df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def write_all(tables: dict[str, DataFrame]) -> None:
        with ThreadPoolExecutor(WRITERS) as pool:
            wh.__dict__.update(zip(tables, pool.map(write, tables.values(), tables), strict=True))

    def mark_of(table: str) -> dt.datetime | None:
        m = marks.get(table)
        return m - lookback if (m is not None and lookback) else m

    src = visible_sources(spark, folder, run_ts)
    new_marks: dict[str, dt.datetime | None] = {}
    wh = Warehouse(spark, folder, run_ts)
    wh.src = src

    # Snapshots: apply the extract runs not yet reflected in the stored history.
    for entity, spec in SNAPSHOTS.items():
        extracts = getattr(src, spec.extract_table)
        hist = write(
            snapshot_increment(entity, prev_table(spec.name), extracts, mark=marks.get(spec.name)), spec.name
        )
        wh.__dict__[spec.name] = hist
        new_marks[spec.name] = extracts.agg(F.max("extracted_at")).first()[0] or marks.get(spec.name)

    # Bronze: keyed upserts of changed rows, line replacement, version copies.
    write_all({
        f"bronze_{key}": bronze.load_keyed(key, prev_table(f"bronze_{key}"), getattr(src, table), run_ts, mark_of(table))
        for key, table in KEYED.items()
    })
    lines = bronze.load_order_lines(prev_table("bronze_order_lines"), src.order_lines, run_ts, mark_of("order_lines"))
    wh.__dict__["bronze_order_lines"] = write(lines, "bronze_order_lines")
    loaded = [*KEYED.values(), "order_lines"]
    newest = spark.range(1)
    for table in loaded:  # one row
        newest = newest.crossJoin(getattr(src, table).agg(F.max("updated_at").alias(table)))
    new_marks |= {t: newest_of or marks.get(t) for t, newest_of in newest.select(*loaded).first().asDict().items()}
    prev_run_ts = marks.get("_run_ts")
    write_all({
        f"bronze_{entity}": bronze.load_versions(entity, prev_table(f"bronze_{entity}"), wh.__dict__[spec.name], run_ts, prev_run_ts)
        for entity, spec in SNAPSHOTS.items()
    })
    write_all({t: getattr(wh, t) for t in BASKET_BRONZE})

    # Silver: customers, products and current orders are upserted on their
    # surrogate keys from what changed in this run; the other silver tables and
    # all of gold are rebuilt from the stored bronze tables.
    if prev is not None:
        changed_customers = changed_since(src.shop_customers, "updated_at", mark_of("shop_customers"))
        cust_batch = dimensions.dim_customers(
            bronze.bronze_customers(changed_customers, run_ts), src.basket_orders
        )
        wh.__dict__["dim_customers"] = write(
            upsert(prev_table("dim_customers"), cust_batch, ["customer_sk"]), "dim_customers"
        )
        stale = dimensions.products_to_reprocess(
            src.shop_products, src.shop_categories, src.shop_suppliers, mark_of("_run_ts")
        ).select("product_id")
        fresh_products = wh.bronze_products.join(stale, "product_id", "left_semi")
        prod_batch = dimensions.dim_products(
            fresh_products, src.shop_categories, src.shop_suppliers, src.basket_products
        )
        wh.__dict__["dim_products"] = write(
            upsert(prev_table("dim_products"), prod_batch, ["product_sk"]), "dim_products"
        )
        changed_versions = bronze.versions_changed_since(wh.__dict__["bronze_orders"], prev_run_ts)
        order_batch = facts.fact_orders(changed_versions, src.basket_orders)
        # Basket orders come whole with every batch, so only the shop's are looked up.
        from_shop = F.col("_source_system") == SHOP
        shop_orders = upsert(prev_table("fact_orders").where(from_shop), order_batch.where(from_shop), ["order_sk"])
        wh.__dict__["fact_orders"] = write(shop_orders.unionByName(order_batch.where(~from_shop)), "fact_orders")
    for step in STEPS:
        write_all({t: getattr(wh, t) for t in step if t not in wh.__dict__})
    write(wh.customer_rfm(as_of or run_ts.date()), "customer_rfm")

    new_marks["_run_ts"] = run_ts
    manifest = spark.createDataFrame(
        [(k, v) for k, v in new_marks.items()], "table_name string, mark timestamp_ntz"
    )
    manifest.coalesce(1).write.mode("overwrite").parquet(os.path.join(out, MANIFEST))
    return out


def run_schedule(
    spark: SparkSession,
    folder: str,
    root: str,
    run_times: Iterable[dt.datetime],
    lookback: dt.timedelta | None = None,
    as_of: dt.date | None = None,
) -> str:
    """Run refreshes at each time in order; already committed runs are skipped."""
    out = root
    for t in run_times:
        out = refresh(spark, folder, root, t, lookback, as_of)
    return out


def run_summary(spark: SparkSession, run_folder: str) -> DataFrame:
    """Row count of every table a committed run stored."""
    tables = list_dirs(spark, run_folder)
    parts = [
        spark.read.parquet(os.path.join(run_folder, t)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), F.col("row_count").cast("bigint")
        )
        for t in tables
        if t != MANIFEST
    ]
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


# Tables that hold the same rows however often they are refreshed, apart from their load times.
COMPARED = (
    *(spec.name for spec in SNAPSHOTS.values()),
    *(f"bronze_{name}" for name in (*KEYED, "order_lines", *SNAPSHOTS)),
    *BASKET_BRONZE, *(t for t in SILVER_GOLD if not t.startswith("category_")), "customer_rfm",
)
LOAD_TIMES = ("_bronze_loaded_at", "_bronze_load_date")


def equivalence(spark: SparkSession, run_folder: str, rebuilt: Warehouse, as_of: dt.date) -> DataFrame:
    """Every refreshed table of a run against the same table of a full rebuild.

    Returns ``table_name``, ``refreshed_rows``, ``rebuilt_rows`` and
    ``differing_rows``: rows that only one side has, repeats counted.
    """
    parts = []
    for table in COMPARED:
        whole = rebuilt.customer_rfm(as_of) if table == "customer_rfm" else getattr(rebuilt, table)
        stored = spark.read.parquet(os.path.join(run_folder, table))
        parts.append(row_differences(stored, whole, LOAD_TIMES).select(
            F.lit(table).alias("table_name"), F.col("left_rows").alias("refreshed_rows"),
            F.col("right_rows").alias("rebuilt_rows"), "differing_rows",
        ))
    return reduce(DataFrame.unionByName, parts)
