"""What jobs that advance stored tables step by step write of them."""

import datetime as dt
import glob
import os

from shelfwise import jobs
from shelfwise.plans import basket, quality, refresh
from shelfwise.plans.loads import snapshot_by_runs
from shelfwise.plans.snapshots import snapshot
from shelfwise.session import new_work_dir
from shelfwise.sources.tables import SCHEMAS, Sources


def test_a_step_does_not_store_the_whole_history_again(spark):
    # Made up for the test: 400 payments in January, and a few that change in each month after.
    def image(key, month, status):
        at = dt.datetime(2025, month, 3)
        return (key, key, "COD", None, at, status, at, at)

    rows = [image(k, 1, "FAILED") for k in range(400)]
    rows += [image(k, month, "SUCCESS" if month % 2 else "FAILED") for month in range(2, 9) for k in range(5)]
    extracts = spark.createDataFrame(rows + rows[:9], SCHEMAS["payment_extracts"])
    path = new_work_dir(spark, "payments-by-run-test")
    history = snapshot_by_runs(path, "payments", extracts, buckets=2)
    whole = snapshot("payments", extracts)
    assert history.exceptAll(whole).count() == 0 and whole.exceptAll(history).count() == 0
    assert history.count() == 400 + 6 * 5
    steps = glob.glob(f"{path.removeprefix('file:')}/version=*")
    assert len(steps) == 9
    assert spark.read.option("recursiveFileLookup", True).parquet(*steps).count() < 2 * 400


def test_a_refresh_stores_hex_keys_compressed(spark, data_root):
    root = new_work_dir(spark, "refresh-size-test")
    run = refresh.refresh(spark, f"{data_root}/sf0.001", root, dt.datetime(2026, 2, 1)).removeprefix("file:")
    # Two hex digits hold a byte, and the line fact has three keys of 32 digits: the line's own is never repeated.
    files = glob.glob(f"{run}/fact_order_items/*.parquet")
    rows = spark.read.parquet(*files).count()
    assert sum(map(os.path.getsize, files)) < 32 * rows


def test_few_counters_are_kept_of_an_id_however_many_references_there_are(spark, data_root):
    found = quality.orphan_references(Sources(spark, os.path.join(data_root, "sf0.001")))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    grouping = next(line for line in plan.splitlines() if "Aggregate [parent" in line)
    assert 1 < grouping.count("count(") <= 5  # its own key, and the references to one parent


def test_tables_that_several_checks_read_are_built_once(spark, data_root, monkeypatch):
    stored, store = [], jobs.store
    monkeypatch.setattr(jobs, "store", lambda spark, df, name: stored.append(name) or store(spark, df, name))
    report = jobs.quality_report(spark, os.path.join(data_root, "sf0.001"))
    assert {"checked_fact_orders", "checked_dim_products", "checked_product_performance"} < set(stored)
    assert report.count() > 100


def test_reorder_candidates_read_the_basket_lines_twice(spark, data_root):
    src = Sources(spark, os.path.join(data_root, "sf0.001"))
    plan = basket.reorder_candidates(src.basket_orders, src.basket_lines)._jdf.queryExecution().optimizedPlan().toString()
    lines = [line for line in plan.splitlines() if "Relation [" in line and "add_to_cart_order" in line]
    assert len(lines) == 2  # for users with their products, and for products
