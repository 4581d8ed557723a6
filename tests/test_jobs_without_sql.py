"""Jobs whose result no SQL states: checked against brute force, exact counts,
held-out accuracy or a full rebuild."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.plans import basket, history, quality, refresh
from shelfwise.plans.warehouse import Warehouse
from shelfwise.session import new_work_dir


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _brute_force_lookback(ex: pd.DataFrame, lookback: pd.Timedelta) -> dict:
    """The load as written: run by run, re-reading rows above mark - lookback."""
    ex = ex.drop_duplicates()
    target: dict = {}
    mark = None
    for run in sorted(ex["extracted_at"].unique()):
        seen = ex[ex["extracted_at"] <= run]
        batch = seen if mark is None else seen[seen["updated_at"] > mark - lookback]
        if len(batch) == 0:
            continue
        latest = batch.sort_values("extracted_at").groupby("order_id").tail(1)
        for r in latest.itertuples(index=False):
            target[r.order_id] = (r.status, r.extracted_at)
        m = batch["updated_at"].max()
        mark = m if mark is None else max(mark, m)
    return target


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_lookback_load_matches_run_by_run_loop(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    ex = spark.read.parquet(os.path.join(folder, "order_extracts.parquet"))
    want = _brute_force_lookback(ex.toPandas(), pd.Timedelta(hours=2))
    got = history.lookback_incremental_load(ex, dt.timedelta(hours=2)).collect()
    assert {r.order_id: (r.status, pd.Timestamp(r.extracted_at)) for r in got} == {
        k: (v[0], pd.Timestamp(v[1])) for k, v in want.items()
    }
    out = jobs.lookback_incremental_load(spark, folder)
    assert out.count() == ex.select("order_id").distinct().count()


def test_reorder_prediction_ranks_held_out_users(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    src = Warehouse(spark, folder).src
    scored = jobs.reorder_prediction(spark, folder)
    cand = basket.reorder_candidates(src.basket_orders, src.basket_lines)
    held_out = cand.where(~basket.user_split("user_id"))
    assert scored.count() == held_out.count()
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert basket.roc_auc(scored, held_out.select("user_id", "product_id", "label")) >= 0.60


def test_distinct_sketches_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    src = Warehouse(spark, folder).src
    cur = history.order_current_state(src.order_extracts)
    exact = cur.where(F.col("order_date").isNotNull()).groupBy(F.to_date("order_date").alias("day")).agg(
        F.count_distinct("customer_id").alias("n"))
    j = exact.join(jobs.approx_daily_customers(spark, folder), "day", "full").toPandas()
    small = j[j["n"] < 100]
    assert (small["n"] == small["approx_customers"]).all()
    rel = (j["approx_customers"] - j["n"]).abs() / j["n"].clip(lower=1)
    assert (rel <= 0.05).mean() >= 0.95
    reach = jobs.approx_product_reach(spark, folder)
    exact_reach = src.basket_lines.join(src.basket_orders, "order_id").groupBy("product_id").agg(
        F.count_distinct("user_id").alias("n"))
    r = exact_reach.join(reach, "product_id", "full").toPandas()
    assert ((r["approx_users"] - r["n"]).abs() <= (0.05 * r["n"]).where(r["n"] >= 100, 0)).all()


def test_quantiles_are_actual_totals_near_their_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    cur = history.order_current_state(Warehouse(spark, folder).src.order_extracts).where(
        F.col("total_amount").isNotNull()).toPandas()
    cur["ym"] = list(zip(cur["order_date"].dt.year, cur["order_date"].dt.month))
    q = jobs.approx_order_value_quantiles(spark, folder).toPandas()
    for row in q.itertuples(index=False):
        vals = sorted(float(v) for v in cur[cur["ym"] == (row.year, row.month)]["total_amount"])
        n = len(vals)
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in vals
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(r - p * n) for r in ranks) <= max(1.0, 0.01 * n) + 1


def test_refresh_equals_full_rebuild_and_restarts(spark, small):
    root = new_work_dir(spark, "refresh-test")
    times = [dt.datetime(2024, 7, 1), dt.datetime(2025, 7, 1), dt.datetime(2026, 2, 1)]
    last = refresh.run_schedule(spark, small, root, times)
    assert refresh.run_schedule(spark, small, root, times) == last
    full = Warehouse(spark, small, times[-1])
    for table in ("fact_orders", "fact_order_items", "dim_customers", "dim_products", "sales_daily",
                  "sales_by_category", "payment_summary", "returns_by_product", "fulfillment_times",
                  "fact_orders_history"):
        stored = spark.read.parquet(os.path.join(last, table))
        built = getattr(full, table)
        assert stored.exceptAll(built.select(*stored.columns)).count() == 0, table
        assert built.select(*stored.columns).exceptAll(stored).count() == 0, table
    # bronze copies of versions equal the bulk copy apart from load times
    stored = spark.read.parquet(os.path.join(last, "bronze_orders")).drop("_bronze_loaded_at", "_bronze_load_date")
    built = full.bronze_orders.drop("_bronze_loaded_at", "_bronze_load_date")
    assert stored.exceptAll(built).count() == 0 and built.exceptAll(stored).count() == 0


def test_quality_report_flags_planted_faults(spark, small):
    wh = Warehouse(spark, small)
    report = {(r.table_name, r.check_name): r for r in quality.quality_report(wh.src, wh, jobs.FRESHNESS_AS_OF).collect()}
    assert {r.status for r in report.values() if r.severity == "error"} == {"pass"}
    before = report[("fact_order_items", "has_parent(order_sk)")].failures
    # Made up for the test: a repeated customer, and three lines of an order that doesn't exist.
    wh.__dict__["dim_customers"] = wh.dim_customers.unionByName(wh.dim_customers.limit(1))
    lost = wh.fact_order_items.limit(3).withColumn("order_sk", F.lit("no such order"))
    wh.__dict__["fact_order_items"] = wh.fact_order_items.unionByName(lost)
    # And employees without an id, in a warehouse that nobody knows.
    read, moved = wh.src.table, wh.src.table("shop_employees").limit(2).withColumns(
        {"employee_id": F.lit(None).cast("long"), "warehouse_id": F.lit(987).cast("long")}
    )
    wh.src.table = lambda name: read(name).unionByName(moved) if name == "shop_employees" else read(name)
    unknown = report[("shop_employees", "has_parent(warehouse_id)")].failures
    report = {(r.table_name, r.check_name): r for r in quality.quality_report(wh.src, wh, jobs.FRESHNESS_AS_OF).collect()}
    assert report[("dim_customers", "unique(customer_sk)")].status == "error"
    orphans = report[("fact_order_items", "has_parent(order_sk)")]
    assert orphans.failures == before + 3 and orphans.example and orphans.status == "warn"
    assert report[("shop_employees", "not_null(employee_id)")].failures == 2
    assert report[("shop_employees", "has_parent(warehouse_id)")].failures == unknown + 2
    assert ("return_extracts", "fresh(updated_at)") in report


def test_a_loaded_null_is_reported_as_loaded(spark):
    from shelfwise.plans import history

    at = dt.datetime(2025, 1, 1)
    schema = "order_id long, status string, total_amount decimal(12,2), updated_at timestamp_ntz, extracted_at timestamp_ntz"
    loaded = spark.createDataFrame([(1, None, None, at, at)], schema)
    current = spark.createDataFrame([(1, "DELIVERED", None, at, at), (2, "SHIPPED", None, at, at)], schema)
    got = {r.order_id: (r.status, r.missed) for r in history.lookback_missed(loaded, current).collect()}
    assert got[1] == (None, True) and got[2][0] == "SHIPPED"


def test_dim_employees_keeps_every_employee_with_trimmed_text(spark, small):
    rows = {r["natural_employee_id"]: r for r in jobs.dim_employees(spark, small).collect()}
    source = spark.read.parquet(f"{small}/shop_employees.parquet").collect()
    assert len(rows) == len(source)
    for e in source:
        row = rows[str(e["employee_id"])]
        assert row["hire_date"] == e["hire_date"]
        for c in ("first_name", "last_name", "email"):
            assert row[c] == (e[c] if e[c] is None else e[c].strip(" "))


def test_bronze_loads_follow_the_incremental_law(spark, small):
    from shelfwise.plans import bronze

    src = Warehouse(spark, small).src
    run = dt.datetime(2026, 2, 1)
    mark = dt.datetime(2025, 1, 1)
    before = src.order_lines.where(F.col("updated_at") <= mark)
    first = bronze.load_order_lines(None, before, run, None)
    first = spark.createDataFrame(first.collect(), first.schema)
    again = bronze.load_order_lines(first, src.order_lines, run, mark)
    full = bronze.bronze_order_lines(src.order_lines, run)
    assert again.exceptAll(full).count() == 0 and full.exceptAll(again).count() == 0
    cust_first = bronze.load_keyed("customers", None, src.shop_customers.where(F.col("updated_at") <= mark), run, None)
    cust_first = spark.createDataFrame(cust_first.collect(), cust_first.schema)
    cust = bronze.load_keyed("customers", cust_first, src.shop_customers, run, mark)
    full_c = bronze.bronze_customers(src.shop_customers, run)
    assert cust.exceptAll(full_c).count() == 0 and full_c.exceptAll(cust).count() == 0


def test_refresh_redoes_a_run_stopped_before_its_manifest(spark, small):
    root = new_work_dir(spark, "refresh-restart")
    first, second = dt.datetime(2025, 1, 1), dt.datetime(2026, 2, 1)
    refresh.refresh(spark, small, root, first)
    # A stop mid-run: the second run wrote part of a table but never its manifest.
    partial = os.path.join(root, refresh.run_name(second), "fact_orders")
    spark.range(3).write.mode("overwrite").parquet(partial)
    assert refresh.committed_runs(spark, root) == [refresh.run_name(first)]
    last = refresh.refresh(spark, small, root, second)
    assert refresh.committed_runs(spark, root) == [refresh.run_name(first), refresh.run_name(second)]
    built = Warehouse(spark, small, second).fact_orders
    stored = spark.read.parquet(os.path.join(last, "fact_orders"))
    assert stored.exceptAll(built.select(*stored.columns)).count() == 0
    assert built.select(*stored.columns).exceptAll(stored).count() == 0
