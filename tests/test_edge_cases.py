"""Hand-computed cases for the operators and marts, on rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.columns import (
    date_key,
    hour_boundaries,
    normalize_tier,
    ratio_half_up,
    surrogate_key,
    ts_lit,
)
from shelfwise.operators.incremental import changed_since, high_watermark, upsert
from shelfwise.operators.scd2 import snapshot_apply, snapshot_versions
from shelfwise.plans import dimensions, facts, marts

T = dt.datetime


def test_surrogate_key(spark):
    df = spark.createDataFrame([(1,), (None,)], "id bigint")
    rows = df.select(surrogate_key("shop", "id").alias("a"), surrogate_key("basket", "id").alias("b")).collect()
    assert rows[0]["a"] == "a6a8bc90c0d6ec43cc959ec2e0737184"
    assert rows[0]["b"] != rows[0]["a"]
    assert rows[1]["a"] is None


def test_normalize_tier(spark):
    df = spark.createDataFrame([("SILVR",), (None,), ("Diamond",), (" gold",), ("plat",), ("",)], "t string")
    got = [r[0] for r in df.select(normalize_tier("t")).collect()]
    assert got == ["Silver", "Unknown", "Diamond", " gold", "Platinum", ""]
    twice = [r[0] for r in df.select(normalize_tier(normalize_tier("t"))).collect()]
    assert twice == got


@pytest.mark.parametrize(
    "num,den,places,want",
    [(1, 32, 4, 0.0313), (1, 3, 4, 0.3333), (2, 3, 4, 0.6667), (Decimal("1.005"), 1, 2, 1.01),
     (Decimal("-1.005"), 1, 2, -1.01), (5, 0, 2, None), (Decimal("34.00"), 3, 2, 11.33)],
)
def test_ratio_half_up(spark, num, den, places, want):
    df = spark.createDataFrame([(Decimal(num), Decimal(den))], "n decimal(20,4), d decimal(20,4)")
    assert df.select(ratio_half_up("n", "d", places)).first()[0] == want


def test_hour_boundaries(spark):
    df = spark.createDataFrame([(T(2024, 1, 1, 10, 59), T(2024, 1, 1, 11, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(hour_boundaries("a", "b")).first()[0] == 1


def _extracts(spark, rows):
    return spark.createDataFrame(
        rows, "order_id bigint, customer_id bigint, status string, total_amount decimal(12,2), extracted_at timestamp_ntz"
    )


COLS = ["order_id", "customer_id", "status", "total_amount"]


def _versions(df):
    return {(r["order_id"], r["status"], r["valid_from"], r["valid_to"]) for r in df.collect()}


def test_scd2_incremental_equals_bulk_and_replay(spark):
    ex = _extracts(spark, [
        (1, 10, "PENDING", Decimal("5.00"), T(2024, 1, 1)),
        (2, 20, "PENDING", Decimal("7.00"), T(2024, 1, 1)),
        (1, 10, "SHIPPED", Decimal("5.00"), T(2024, 1, 2)),
        (1, 10, "SHIPPED", Decimal("5.00"), T(2024, 1, 3)),
        (3, 30, "PENDING", Decimal("1.00"), T(2024, 1, 3)),
        (1, 10, "DELIVERED", Decimal("5.00"), T(2024, 1, 4)),
    ])
    bulk = snapshot_versions(ex, "order_id", ["status", "total_amount"], COLS)
    hist = mark = None
    for day in (1, 2, 3, 4):
        run = ex.where(F.col("extracted_at") == T(2024, 1, day))
        applied = snapshot_apply(hist, run, "order_id", ["status", "total_amount"], COLS, mark)
        hist = spark.createDataFrame(applied.collect(), applied.schema)
        mark = T(2024, 1, day)
    assert set(map(tuple, hist.collect())) == set(map(tuple, bulk.collect()))
    replay = snapshot_apply(hist, ex.where(F.col("extracted_at") == T(2024, 1, 2)), "order_id",
                            ["status", "total_amount"], COLS, mark)
    assert set(map(tuple, replay.collect())) == set(map(tuple, bulk.collect()))
    # order 2 never reappears and stays open
    assert bulk.where((F.col("order_id") == 2) & F.col("valid_to").isNull()).count() == 1


def test_scd2_rejects_a_run_older_than_the_last_one_applied(spark):
    run = lambda day, status: _extracts(spark, [(1, 10, status, Decimal("5.00"), T(2024, 1, day))])
    apply = lambda hist, images, mark: snapshot_apply(hist, images, "order_id", ["status", "total_amount"], COLS, mark)
    hist = apply(apply(None, run(1, "PENDING"), None), run(3, "PENDING"), T(2024, 1, 1))
    late = apply(hist, run(2, "SHIPPED"), T(2024, 1, 3))
    assert _versions(late) == {(1, "PENDING", T(2024, 1, 1), None)}


def test_changed_since_and_mark(spark):
    df = spark.createDataFrame(
        [(1, T(2025, 6, 30, 23, 59, 59)), (2, T(2025, 7, 1)), (3, T(2025, 7, 1, 0, 0, 1))], "id int, updated_at timestamp_ntz"
    )
    assert [r.id for r in changed_since(df, "updated_at", T(2025, 7, 1)).collect()] == [3]
    assert changed_since(df, "updated_at", None).count() == 3
    assert high_watermark(df, "updated_at") == T(2025, 7, 1, 0, 0, 1)
    assert high_watermark(None, "updated_at") is None


def test_upsert_replaces_every_line_of_a_key(spark):
    target = spark.createDataFrame([(1, 1, 5), (1, 2, 6), (2, 1, 7)], "order_id int, product_id int, q int")
    batch = spark.createDataFrame([(1, 1, 8), (1, 1, 9)], "order_id int, product_id int, q int")
    out = sorted(map(tuple, upsert(target, batch, ["order_id", "product_id"]).collect()))
    assert out == [(1, 1, 8), (1, 1, 9), (1, 2, 6), (2, 1, 7)]


def test_order_items_merge(spark):
    lines = spark.createDataFrame(
        [(1, 7, 1, Decimal("10.00"), Decimal("10.00")), (1, 7, 2, Decimal("12.00"), Decimal("24.00")),
         (2, 7, None, None, None)],
        "order_id bigint, product_id bigint, quantity int, unit_price decimal(18,2), subtotal decimal(18,2)",
    )
    rows = {r["order_sk"]: r for r in facts.shop_order_items(lines).collect()}
    one = rows[spark.range(1).select(surrogate_key("shop", F.lit(1))).first()[0]]
    assert (one["quantity"], one["unit_price"], one["total_price"]) == (3, Decimal("12.00"), Decimal("34.00"))
    two = rows[spark.range(1).select(surrogate_key("shop", F.lit(2))).first()[0]]
    assert (two["quantity"], two["unit_price"], two["total_price"]) == (1, None, None)


def _fact_orders(spark, rows):
    return spark.createDataFrame(
        rows, "order_sk string, _source_system string, natural_order_id string, customer_sk string, date_id int, "
              "order_status string, total_amount decimal(18,2)"
    )


def test_sales_daily_zero_day(spark):
    fo = _fact_orders(spark, [("a", "shop", "1", "c", 20240102, "DELIVERED", Decimal("10.00")),
                              ("b", "shop", "2", "c", 20240102, "CANCELLED", None),
                              ("z", "basket", "9", "u", 0, "N/A", Decimal("0.00"))])
    out = {r["date_id"]: r for r in marts.sales_daily(fo, dimensions.dim_date(spark)).collect()}
    assert out[20240101]["total_orders"] == 0 and out[20240101]["average_order_value"] == 0.0
    assert out[20240102]["total_orders"] == 2 and out[20240102]["average_order_value"] == 5.0
    assert sum(r["total_orders"] for r in out.values()) == 2


@pytest.mark.parametrize(
    "recency,frequency,segment",
    [(30, 5, "VIP"), (31, 5, "Regular"), (30, 2, "New"), (30, 3, "Regular"), (90, 1, "Regular"),
     (91, 1, "Churned"), (None, 0, "Regular")],
)
def test_rfm_rules(spark, recency, frequency, segment):
    df = spark.createDataFrame([(recency, frequency)], "r int, f bigint")
    assert df.select(marts.rfm_segment(F.col("r"), F.col("f"))).first()[0] == segment


def test_payment_summary_example(spark):
    fp = spark.createDataFrame(
        [("p1", 20240105, Decimal("100.00"), "CARD", "SUCCESS"), ("p2", 20240105, Decimal("30.00"), "CARD", "REFUNDED"),
         ("p3", 20240105, Decimal("20.00"), "CARD", "FAILED")],
        "payment_sk string, date_id int, payment_amount decimal(18,2), payment_method string, payment_status string",
    )
    r = marts.payment_summary(fp, dimensions.dim_date(spark)).first()
    assert (r["gross_amount"], r["net_amount"]) == (Decimal("150.00"), Decimal("70.00"))
    assert r["success_rate"] == r["failure_rate"] == r["refund_rate"] == 0.3333
    assert r["avg_transaction_amount"] == 50.0


def test_returns_by_product_tie_and_unsold(spark):
    dim = spark.createDataFrame(
        [("p1", "shop", "A", "C", "N/A", "S", Decimal("2.00")), ("p2", "shop", "B", "C", "N/A", "S", None)],
        "product_sk string, _source_system string, product_name string, category_name string, "
        "sub_category_name string, supplier_name string, current_price decimal(18,2)",
    )
    items = spark.createDataFrame(
        [("o1", "p1", "shop", 1, Decimal("2.00"), Decimal("2.00")), ("o2", "p1", "shop", 1, Decimal("2.00"), Decimal("2.00"))],
        "order_sk string, product_sk string, _source_system string, quantity bigint, unit_price decimal(18,2), "
        "total_price decimal(18,2)",
    )
    rets = spark.createDataFrame(
        [("o1", "WRONG_ITEM", "APPROVED"), ("o2", "DEFECTIVE", "APPROVED"), ("o2", "DEFECTIVE", "REJECTED")],
        "order_sk string, return_reason string, return_status string",
    )
    out = {r["product_sk"]: r for r in marts.returns_by_product(dim, items, rets).collect()}
    assert out["p1"]["top_return_reason"] == "DEFECTIVE" and out["p1"]["top_reason_count"] == 1
    assert out["p1"]["total_return_orders"] == 2 and out["p1"]["return_rate"] == 1.0
    assert out["p2"]["return_rate"] is None and out["p2"]["top_return_reason"] == "N/A"
    assert out["p2"]["current_price"] == Decimal("0.00")
    perf = {r["product_sk"]: r for r in marts.product_performance(
        dim.drop("sub_category_name", "current_price", "_source_system"), items, rets).collect()}
    assert perf["p2"]["return_rate"] == 0.0 and perf["p1"]["return_count"] == 3


def test_sales_by_category_return_rate(spark):
    n = 32
    items = spark.createDataFrame(
        [(f"o{i}", "p", "shop", 1, Decimal("1.00")) for i in range(n)],
        "order_sk string, product_sk string, _source_system string, quantity bigint, total_price decimal(18,2)",
    )
    fo = _fact_orders(spark, [(f"o{i}", "shop", str(i), "c", 20240301, "DELIVERED", Decimal("1.00")) for i in range(n)])
    dim = spark.createDataFrame([("p", "shop", "Cat", "N/A")],
                                "product_sk string, _source_system string, category_name string, sub_category_name string")
    rets = spark.createDataFrame([("o3", "APPROVED"), ("o4", "REJECTED")], "order_sk string, return_status string")
    r = marts.sales_by_category(items, fo, dimensions.dim_date(spark), dim, rets).first()
    assert (r["total_orders"], r["returned_orders"], r["return_rate"]) == (32, 1, 0.0313)


def test_fulfillment_first_seen_shipped_is_dropped(spark):
    h = spark.createDataFrame(
        [("a", "1", "PENDING", T(2024, 1, 1, 10, 59)), ("a", "1", "PROCESSING", T(2024, 1, 1, 11, 1)),
         ("b", "2", "SHIPPED", T(2024, 1, 1, 9))],
        "order_sk string, natural_order_id string, order_status string, valid_from timestamp_ntz",
    )
    ships = spark.createDataFrame([], "order_sk string, natural_warehouse_id string")
    rows = marts.fulfillment_times(h, ships).collect()
    assert len(rows) == 1 and rows[0]["hours_to_process"] == 1 and rows[0]["natural_warehouse_id"] is None


def test_order_total_tolerance(spark):
    from shelfwise.plans.quality import order_total_mismatches

    fo = _fact_orders(spark, [("a", "shop", "1", "c", 1, "X", Decimal("10.10")),
                              ("b", "shop", "2", "c", 1, "X", Decimal("10.11")),
                              ("c", "shop", "3", "c", 1, "X", Decimal("5.00"))])
    items = spark.createDataFrame([("a", "shop", Decimal("10.00")), ("b", "shop", Decimal("10.00"))],
                                  "order_sk string, _source_system string, total_price decimal(18,2)")
    assert sorted(r.order_sk for r in order_total_mismatches(fo, items).collect()) == ["b", "c"]


def test_date_key(spark):
    df = spark.createDataFrame([(T(2024, 2, 29, 23, 59),)], "t timestamp_ntz")
    assert df.select(date_key("t")).first()[0] == 20240229
    assert df.select(ts_lit("2024-02-29 23:59:00") == F.col("t")).first()[0]


def test_products_to_reprocess_ignores_missing_lookups_and_null_times(spark):
    products = spark.createDataFrame(
        [(1, 10, 100, T(2024, 6, 1)), (2, 11, 101, T(2024, 6, 1)), (3, 99, None, T(2025, 2, 1)),
         (4, 10, 100, None)],
        "product_id bigint, category_id bigint, supplier_id bigint, updated_at timestamp_ntz",
    )
    categories = spark.createDataFrame([(10, "A", T(2025, 3, 1)), (11, "B", None)],
                                       "category_id bigint, category_name string, updated_at timestamp_ntz")
    suppliers = spark.createDataFrame([(100, "S", T(2024, 1, 1)), (101, "R", T(2024, 1, 1))],
                                      "supplier_id bigint, supplier_name string, updated_at timestamp_ntz")
    out = {r.product_id: r.changed_at for r in
           dimensions.products_to_reprocess(products, categories, suppliers, T(2025, 1, 1)).collect()}
    # 1 and 4 through their renamed category, 3 on its own change; 2 is untouched
    assert out == {1: T(2025, 3, 1), 3: T(2025, 2, 1), 4: T(2025, 3, 1)}
