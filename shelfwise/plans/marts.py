"""Gold marts: daily and category sales, customer RFM, payments, product
performance, returns and fulfilment lead times.

Every mart aggregates its fact before joining a dimension, so joins see one row
per group instead of one per line. Only the calendar is broadcast on purpose:
its size is fixed by the calendar span. Customer and product dimensions grow
with the data and are joined by shuffle unless adaptive execution measures
them as small at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import (
    MONEY_SUM,
    SHOP,
    date_from_key,
    hour_boundaries,
    normalize_tier,
    ratio_half_up,
    surrogate_key,
)
from shelfwise.operators.running import running_total


def _zero_money() -> F.Column:
    return F.lit(0).cast(MONEY_SUM)


def _shop(df: DataFrame) -> DataFrame:
    return df.where(F.col("_source_system") == SHOP)


def sales_daily(fact_orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Shop orders, revenue and average order value for every calendar day."""
    daily = _shop(fact_orders).groupBy("date_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.coalesce(F.col("total_amount"), F.lit(0))).cast(MONEY_SUM).alias("rev"),
    )
    cal = calendar.select("date_id", "full_date", "day_of_week", "is_weekend")
    joined = cal.join(daily, "date_id", "left")
    orders = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    revenue = F.coalesce(F.col("rev"), _zero_money())
    return joined.select(
        F.col("date_id").cast("int"),
        "full_date",
        F.col("day_of_week").cast("int"),
        F.col("is_weekend").cast("int"),
        orders.alias("total_orders"),
        revenue.alias("total_revenue"),
        F.coalesce(ratio_half_up(revenue, orders, 2), F.lit(0.0)).alias("average_order_value"),
    )


def approved_returned_orders(fact_returns: DataFrame) -> DataFrame:
    """Distinct orders with at least one APPROVED return."""
    return (
        fact_returns.where(F.col("return_status") == "APPROVED")
        .select("order_sk")
        .distinct()
        .withColumn("is_returned", F.lit(1))
    )


def sales_by_category(
    fact_order_items: DataFrame,
    fact_orders: DataFrame,
    calendar: DataFrame,
    dim_products: DataFrame,
    fact_returns: DataFrame,
) -> DataFrame:
    """Monthly shop sales and return rate per category and sub-category.

    Lines are first reduced to one row per (group, order) so that both distinct
    counts become plain counts and sums in the second aggregation, avoiding
    the row expansion of two distinct aggregates in one group.
    """
    orders = _shop(fact_orders).where(F.col("date_id") > 0).select("order_sk", "date_id")
    products = _shop(dim_products).select("product_sk", "category_name", "sub_category_name")
    cal = F.broadcast(calendar.select("date_id", "year", "quarter", "month"))
    lines = _shop(fact_order_items).select("order_sk", "product_sk", "quantity", "total_price")
    joined = lines.join(orders, "order_sk").join(cal, "date_id").join(products, "product_sk")
    keys = ["category_name", "sub_category_name", "year", "quarter", "month"]
    per_order = joined.groupBy(*keys, "order_sk").agg(
        F.sum("quantity").alias("units"),
        F.sum(F.coalesce(F.col("total_price"), F.lit(0))).alias("revenue"),
    )
    flagged = per_order.join(approved_returned_orders(fact_returns), "order_sk", "left")
    agg = flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("units").cast("bigint").alias("total_units_sold"),
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.count("is_returned").alias("returned_orders"),
    )
    return agg.select(
        "category_name",
        "sub_category_name",
        F.col("year").cast("int"),
        F.col("quarter").cast("int"),
        F.col("month").cast("int"),
        F.col("total_orders").cast("bigint"),
        "total_units_sold",
        "total_revenue",
        ratio_half_up("total_revenue", "total_orders", 2).alias("avg_order_value"),
        ratio_half_up("total_revenue", "total_units_sold", 2).alias("avg_unit_price"),
        F.col("returned_orders").cast("bigint"),
        ratio_half_up("returned_orders", "total_orders", 4).alias("return_rate"),
    )


def category_revenue_share(by_category: DataFrame) -> DataFrame:
    """Revenue per category and its share of all category revenue.

    The total is a one-row aggregate joined back to the per-category rows.
    """
    per_cat = by_category.groupBy("category_name").agg(
        F.sum("total_revenue").cast(MONEY_SUM).alias("revenue")
    )
    total = per_cat.agg(F.sum("revenue").alias("_total"))
    return per_cat.crossJoin(F.broadcast(total)).select(
        "category_name",
        "revenue",
        ratio_half_up("revenue", "_total", 4).alias("revenue_share"),
    )


def category_revenue_trend(by_category: DataFrame) -> DataFrame:
    """Revenue per year, month and category (months without sales are absent)."""
    return by_category.groupBy("year", "month", "category_name").agg(
        F.sum("total_revenue").cast(MONEY_SUM).alias("revenue")
    ).select(F.col("year").cast("int"), F.col("month").cast("int"), "category_name", "revenue")


RFM_RULES = (
    ("VIP", lambda r, f: (r <= 30) & (f >= 5)),
    ("Churned", lambda r, f: (r > 90) & (f <= 1)),
    ("New", lambda r, f: (r <= 30) & (f <= 2)),
)


def rfm_segment(recency: F.Column, frequency: F.Column) -> F.Column:
    """First matching rule; everything else (no orders included) is Regular."""
    expr = None
    for name, rule in RFM_RULES:
        cond = F.coalesce(rule(recency, frequency), F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("Regular"))


def customer_order_stats(fact_orders: DataFrame) -> DataFrame:
    """Per shop customer: latest order day, order count and order value."""
    stats = _shop(fact_orders).groupBy("customer_sk").agg(
        F.max(F.when(F.col("date_id") > 0, F.col("date_id"))).alias("last_key"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").alias("monetary"),
    )
    return stats.select("customer_sk", date_from_key("last_key").alias("last_order_date"), "frequency", "monetary")


def customer_rfm(dim_customers: DataFrame, fact_orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency, frequency, monetary value and segment of every shop customer."""
    stats = customer_order_stats(fact_orders)
    cust = _shop(dim_customers).select(
        "customer_sk", "natural_customer_id", "first_name", "last_name", "email", "loyalty_tier"
    )
    joined = cust.join(stats, "customer_sk", "left")
    recency = F.datediff(F.lit(as_of), F.col("last_order_date"))
    frequency = F.coalesce(F.col("frequency"), F.lit(0)).cast("bigint")
    return joined.select(
        "customer_sk",
        "natural_customer_id",
        "first_name",
        "last_name",
        "email",
        "loyalty_tier",
        "last_order_date",
        recency.cast("int").alias("recency"),
        frequency.alias("frequency"),
        F.coalesce(F.col("monetary"), _zero_money()).cast(MONEY_SUM).alias("monetary"),
        rfm_segment(recency, frequency).alias("rfm_segment"),
    )


PAYMENT_STATUSES = (("SUCCESS", "success"), ("FAILED", "failed"), ("REFUNDED", "refund"))


def payment_summary(fact_payments: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily payment amounts and status rates per payment method."""
    status = F.col("payment_status")
    amount = F.col("payment_amount")
    aggs = [
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(amount).alias("gross_amount"),
        F.sum(amount).alias("_sum"),
        F.count(amount).alias("_cnt"),
        F.max(amount).alias("max_transaction_amount"),
        F.min(amount).alias("min_transaction_amount"),
    ]
    for value, name in PAYMENT_STATUSES:
        aggs.append(F.sum(F.when(status == value, amount).otherwise(F.lit(0))).alias(f"{name}_amount"))
        aggs.append(F.count_if(status == value).alias(f"{name}_count"))
    per_day = fact_payments.groupBy("date_id", "payment_method").agg(*aggs)
    cal = F.broadcast(
        calendar.select("date_id", "full_date", "year", "quarter", "month", "day_of_month", "is_weekend")
    )
    j = per_day.join(cal, "date_id")
    n = F.col("total_transactions")
    return j.select(
        F.col("date_id").cast("int"),
        "full_date",
        F.col("year").cast("int"),
        F.col("quarter").cast("int"),
        F.col("month").cast("int"),
        F.col("day_of_month").cast("int"),
        F.col("is_weekend").cast("int"),
        "payment_method",
        n.cast("bigint").alias("total_transactions"),
        F.col("gross_amount").cast(MONEY_SUM),
        (F.col("success_amount") - F.col("refund_amount")).cast(MONEY_SUM).alias("net_amount"),
        F.col("success_amount").cast(MONEY_SUM),
        F.col("failed_amount").cast(MONEY_SUM),
        F.col("refund_amount").cast(MONEY_SUM),
        F.col("success_count").cast("bigint").alias("success_count"),
        F.col("failed_count").cast("bigint").alias("failure_count"),
        F.col("refund_count").cast("bigint").alias("refund_count"),
        ratio_half_up("_sum", "_cnt", 2).alias("avg_transaction_amount"),
        F.col("max_transaction_amount").cast("decimal(18,2)"),
        F.col("min_transaction_amount").cast("decimal(18,2)"),
        ratio_half_up("success_count", n, 4).alias("success_rate"),
        ratio_half_up("failed_count", n, 4).alias("failure_rate"),
        ratio_half_up("refund_count", n, 4).alias("refund_rate"),
    )


def returns_per_order(fact_returns: DataFrame, approved_only: bool = False) -> DataFrame:
    """Number of returns per order (approved ones only if asked)."""
    r = fact_returns.where(F.col("return_status") == "APPROVED") if approved_only else fact_returns
    return r.groupBy("order_sk").agg(F.count(F.lit(1)).alias("returns"))


def product_performance(dim_products: DataFrame, fact_order_items: DataFrame, fact_returns: DataFrame) -> DataFrame:
    """All-time units, revenue and return count of every product of both feeds.

    Units and revenue are summed per product directly (map-side partial
    aggregation absorbs the most popular products). A return is charged to
    every product of its order: returns are counted per order and joined to
    the lines on the order key first, so only lines of returned orders go on
    to the distinct (product, order) step; a hot product never multiplies
    return rows.
    """
    sales = fact_order_items.groupBy("product_sk").agg(
        F.sum("quantity").alias("qty"),
        F.sum(F.coalesce(F.col("total_price"), F.lit(0))).alias("rev"),
    )
    charged = (  # only shop orders have returns
        _shop(fact_order_items).select("order_sk", "product_sk")
        .join(returns_per_order(fact_returns), "order_sk")
        .distinct()
        .groupBy("product_sk")
        .agg(F.sum("returns").alias("rc"))
    )
    dim = dim_products.select("product_sk", "product_name", "category_name", "supplier_name")
    j = dim.join(sales, "product_sk", "left").join(charged, "product_sk", "left")
    qty = F.coalesce(F.col("qty"), F.lit(0)).cast("bigint")
    rc = F.coalesce(F.col("rc"), F.lit(0)).cast("bigint")
    return j.select(
        "product_sk",
        "product_name",
        "category_name",
        "supplier_name",
        qty.alias("total_quantity_sold"),
        F.coalesce(F.col("rev"), _zero_money()).cast(MONEY_SUM).alias("total_revenue_generated"),
        rc.alias("return_count"),
        F.when(qty == 0, F.lit(0.0)).otherwise(rc.cast("double") / qty.cast("double")).alias("return_rate"),
    )


def returns_by_product(dim_products: DataFrame, fact_order_items: DataFrame, fact_returns: DataFrame) -> DataFrame:
    """Approved returns per shop product with the most frequent reason.

    Each approved return is charged to every product in its order. Distinct
    orders are counted per (product, reason) and summed over reasons.
    """
    items = _shop(fact_order_items)
    sales = items.groupBy("product_sk").agg(
        F.count_distinct("order_sk").alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum(F.coalesce(F.col("total_price"), F.lit(0))).alias("rev"),
        F.sum(F.coalesce(F.col("unit_price"), F.lit(0)).cast("decimal(18,2)")).alias("prices"),
        F.count("*").alias("lines"),
    )
    approved = fact_returns.where(F.col("return_status") == "APPROVED").select(
        "order_sk", "return_reason"
    ).distinct()
    per_reason = (
        items.select("product_sk", "order_sk")
        .join(approved, "order_sk")
        .distinct()
        .groupBy("product_sk", "return_reason")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    top = per_reason.groupBy("product_sk").agg(
        F.sum("cnt").alias("return_orders"),
        F.min(
            F.struct(
                (-F.col("cnt")).alias("neg"),
                F.col("return_reason").isNull().alias("unnamed"),
                F.col("return_reason").alias("reason"),
            )
        ).alias("top"),
    )
    dim = _shop(dim_products).select(
        "product_sk", "product_name", "category_name", "sub_category_name", "supplier_name", "current_price"
    )
    j = dim.join(sales, "product_sk", "left").join(top, "product_sk", "left")
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    ret = F.coalesce(F.col("return_orders"), F.lit(0)).cast("bigint")
    return j.select(
        "product_sk",
        "product_name",
        "category_name",
        "sub_category_name",
        "supplier_name",
        F.coalesce(F.col("current_price"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("current_price"),
        orders.alias("total_orders"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("total_units_sold"),
        F.coalesce(F.col("rev"), _zero_money()).cast(MONEY_SUM).alias("total_revenue"),
        F.coalesce(ratio_half_up("prices", "lines", 2), F.lit(0.0)).alias("avg_selling_price"),
        ret.alias("total_return_orders"),
        ratio_half_up(ret, orders, 4).alias("return_rate"),
        F.when(F.col("top").isNull(), F.lit("N/A")).otherwise(F.col("top.reason")).alias("top_return_reason"),
        F.coalesce(-F.col("top.neg"), F.lit(0)).cast("bigint").alias("top_reason_count"),
    )


def returns_detail(fact_returns: DataFrame, fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Every return with its original order and its own customer's tier. Only the shop has returns."""
    orders = _shop(fact_orders).select(
        "order_sk",
        "natural_order_id",
        F.col("date_id").alias("original_order_date_id"),
        F.col("total_amount").alias("original_order_amount"),
    )
    cust = _shop(dim_customers).select(F.col("customer_sk").alias("_csk"), "loyalty_tier")
    r = fact_returns.select(
        "return_sk",
        "order_sk",
        "natural_return_id",
        F.col("date_id").alias("return_date_id"),
        "return_reason",
        "return_status",
        "customer_sk",
    )
    j = r.join(orders, "order_sk", "left").join(cust, r["customer_sk"] == F.col("_csk"), "left")
    return j.select(
        "return_sk",
        "order_sk",
        "natural_return_id",
        "return_date_id",
        "return_reason",
        "return_status",
        "natural_order_id",
        "original_order_date_id",
        F.col("original_order_amount").cast("decimal(18,2)"),
        F.col("_csk").alias("customer_sk"),
        "loyalty_tier",
    )


MILESTONES = (("PENDING", "pending_at"), ("PROCESSING", "processing_at"), ("SHIPPED", "shipped_at"), ("DELIVERED", "delivered_at"))


def order_milestones(fact_orders_history: DataFrame) -> DataFrame:
    """Earliest time each order was seen in each status (a conditional pivot)."""
    status = F.col("order_status")
    return fact_orders_history.groupBy("order_sk", "natural_order_id").agg(
        *[F.min(F.when(status == s, F.col("valid_from"))).alias(name) for s, name in MILESTONES]
    )


def fulfillment_times(fact_orders_history: DataFrame, fact_shipments: DataFrame) -> DataFrame:
    """Status milestones and hour lead times of every order seen as PENDING.

    An order with several shipments yields one row per shipment.
    """
    m = order_milestones(fact_orders_history).where(F.col("pending_at").isNotNull())
    ships = fact_shipments.select("order_sk", "natural_warehouse_id")
    j = m.join(ships, "order_sk", "left")
    return j.select(
        "order_sk",
        "natural_order_id",
        "pending_at",
        "processing_at",
        "shipped_at",
        "delivered_at",
        hour_boundaries("pending_at", "processing_at").alias("hours_to_process"),
        hour_boundaries("processing_at", "shipped_at").alias("hours_to_ship"),
        hour_boundaries("shipped_at", "delivered_at").alias("hours_to_deliver"),
        hour_boundaries("pending_at", "delivered_at").alias("total_fulfillment_hours"),
        "natural_warehouse_id",
    )


def fulfillment_by_warehouse_month(fulfillment: DataFrame) -> DataFrame:
    """Monthly delivery speed per warehouse (NULL warehouse is its own group)."""
    d = fulfillment.where(F.col("delivered_at").isNotNull())
    return d.groupBy(
        "natural_warehouse_id",
        F.year("delivered_at").alias("year"),
        F.month("delivered_at").alias("month"),
    ).agg(
        F.count_distinct("order_sk").alias("delivered_orders"),
        F.avg("hours_to_deliver").alias("avg_hours_to_deliver"),
        F.avg("total_fulfillment_hours").alias("avg_total_hours"),
    )


def return_reason_trend(fact_returns: DataFrame) -> DataFrame:
    """Returns per month of return date and trimmed reason, with the approved share.

    NULL reasons form their own group; returns without a date are left out.
    """
    r = fact_returns.where(F.col("return_date").isNotNull())
    agg = r.groupBy(
        F.year("return_date").alias("year"), F.month("return_date").alias("month"), "return_reason"
    ).agg(
        F.count(F.lit(1)).alias("returns"),
        F.count_if(F.col("return_status") == "APPROVED").alias("approved"),
    )
    return agg.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "return_reason",
        F.col("returns").cast("bigint"),
        F.col("approved").cast("bigint").alias("approved_returns"),
        ratio_half_up("approved", "returns", 4).alias("approved_share"),
    )


def carrier_transit_times(fact_shipment_history: DataFrame) -> DataFrame:
    """Hours from a parcel's first IN_TRANSIT version to its first DELIVERED one,
    per carrier of the delivering version and month of delivery.

    Parcels that changed carrier in transit count for the carrier that
    delivered them. Hours count hour boundaries crossed.
    """
    status = F.col("shipment_status")
    per_parcel = fact_shipment_history.groupBy("shipment_sk").agg(
        F.min(F.when(status == "IN_TRANSIT", F.col("valid_from"))).alias("in_transit_at"),
        F.min(F.when(status == "DELIVERED", F.col("valid_from"))).alias("delivered_at"),
        F.min_by(F.col("carrier"), F.when(status == "DELIVERED", F.col("valid_from"))).alias("carrier"),
    ).where(F.col("delivered_at").isNotNull())
    hours = hour_boundaries("in_transit_at", "delivered_at")
    return per_parcel.groupBy(
        "carrier", F.year("delivered_at").alias("year"), F.month("delivered_at").alias("month")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("delivered_parcels"),
        F.count(hours).cast("bigint").alias("timed_parcels"),
        F.avg(hours).alias("avg_transit_hours"),
        F.max(hours).cast("bigint").alias("max_transit_hours"),
    ).select(
        "carrier", F.col("year").cast("int"), F.col("month").cast("int"),
        "delivered_parcels", "timed_parcels", "avg_transit_hours", "max_transit_hours",
    )


def customer_cohort_retention(fact_orders: DataFrame) -> DataFrame:
    """Monthly cohorts of shop customers by first order month, and how many of
    each cohort order again k months later.

    Orders are reduced to distinct (customer, month) pairs first; the cohort
    of each customer is its earliest month, joined back on the customer key.
    """
    active = _shop(fact_orders).select(
        "customer_sk", F.trunc(date_from_key("date_id"), "month").alias("month")
    ).where(F.col("month").isNotNull() & F.col("customer_sk").isNotNull()).distinct()
    first = active.groupBy("customer_sk").agg(F.min("month").alias("cohort_month"))
    j = active.join(first, "customer_sk")
    offset = F.months_between("month", "cohort_month").cast("int")
    per = j.groupBy("cohort_month", offset.alias("months_since")).agg(F.count(F.lit(1)).alias("active"))
    size = per.where(F.col("months_since") == 0).select("cohort_month", F.col("active").alias("cohort_size"))
    return per.join(size, "cohort_month").select(
        "cohort_month",
        "months_since",
        F.col("cohort_size").cast("bigint"),
        F.col("active").cast("bigint").alias("active_customers"),
        ratio_half_up("active", "cohort_size", 4).alias("retention_rate"),
    )


def order_lines_wide(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    payments: DataFrame,
    shipments: DataFrame,
    returns: DataFrame,
) -> DataFrame:
    """Every order line with its order, customer, product, and what was paid, sent and returned of the order.

    Everything about an order is brought together per ``order_sk`` first, its
    customer's tier included, so that the lines are shuffled twice only: on that
    key and on the product's. The keys, which make up most of a line and are
    hex digests, travel as bytes. Lines keep their number: the other side of
    every join has one row per key.
    """
    def packed(rows: DataFrame) -> DataFrame:
        return rows.withColumns({c: F.unhex(c) for c in rows.columns if c.endswith("_sk")})

    paid = packed(payments.where("payment_status = 'SUCCESS'").select("order_sk", "payment_amount")).groupBy("order_sk").agg(
        F.sum(F.coalesce("payment_amount", F.lit(0))).alias("paid")
    )
    sent = packed(shipments.select("order_sk")).groupBy("order_sk").agg(F.count("*").alias("parcels"))
    back = packed(returns.where("return_status = 'APPROVED'").select("order_sk")).distinct().withColumn("returned", F.lit(True))
    lines = packed(items.select("order_item_sk", "order_sk", "product_sk", "_source_system", "quantity", "unit_price", "total_price"))
    order = packed(orders.select(
        "order_sk", "customer_sk", date_from_key("date_id").alias("order_date"), "order_status", F.col("total_amount").alias("order_amount")
    )).join(packed(customers.select("customer_sk", "loyalty_tier")), "customer_sk", "left")
    wide = lines
    for side in (order, paid, sent, back):
        wide = wide.join(side, "order_sk", "left")
    wide = wide.join(
        packed(products.select("product_sk", "product_name", "category_name", "sub_category_name", "supplier_name")), "product_sk", "left"
    )
    wide = wide.withColumns({c: F.lower(F.hex(c)) for c in wide.columns if c.endswith("_sk")})
    return wide.select(
        *lines.columns, "customer_sk", "order_date", "order_status", "order_amount", "loyalty_tier",
        "product_name", "category_name", "sub_category_name", "supplier_name",
        F.coalesce("paid", F.lit(0)).cast(MONEY_SUM).alias("paid_amount"),
        F.coalesce("parcels", F.lit(0)).cast("long").alias("parcels"),
        F.coalesce("returned", F.lit(False)).alias("returned"),
    )


def customer_ledger(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every customer's orders and successful payments in time order, with the running balance.

    ``orders`` and ``payments`` hold one row per id. Cancelled orders are no
    entry, but payments for them are. Entries without a customer form one
    account, which may be large; so may a marketplace's.
    """
    def status() -> F.Column:
        return F.upper(F.trim(F.coalesce("status", F.lit(""))))

    def entries(rows: DataFrame, kind: str, key: str, at: str, amount: F.Column) -> DataFrame:
        return rows.select(
            "customer_id", F.lit(kind).alias("entry_type"), F.col(key).alias("entry_id"), F.col(at).alias("entry_at"),
            F.coalesce(amount, F.lit(0)).cast("decimal(18,2)").alias("amount"),
        )

    ordered = entries(orders.where(~status().isin("CANCELLED", "CANCELED")), "order", "order_id", "order_date", F.col("total_amount"))
    paid = payments.where(status() == "SUCCESS").select("payment_id", "order_id", "payment_date", F.col("amount").alias("paid"))
    paid = paid.join(orders.select("order_id", "customer_id"), "order_id", "left")
    paid = entries(paid, "payment", "payment_id", "payment_date", -F.col("paid"))
    balanced = running_total(ordered.unionByName(paid), ["customer_id"], ["entry_at", "entry_type", "entry_id"], "amount", "balance")
    return balanced.withColumn("balance", F.col("balance").cast(MONEY_SUM))


def sales_overview(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Shop sales by month, category and loyalty tier, and by every subset of the three.

    ``orders`` holds open versions, ``customers`` all images: an order counts for
    the tier that its customer held at the time. Lines are summed per order and
    category before the levels are built, so that few rows are multiplied.
    """
    dated = orders.select("order_id", "customer_id", "order_date")
    images = customers.select("customer_id", "updated_at", "loyalty_tier")
    held = dated.join(images, "customer_id").where("updated_at <= order_date").groupBy("order_id").agg(
        normalize_tier(F.max_by("loyalty_tier", "updated_at")).alias("loyalty_tier")
    )
    order = dated.join(held, "order_id", "left").select(
        surrogate_key(SHOP, "order_id").alias("order_sk"), "order_id", "customer_id",
        F.trunc("order_date", "month").alias("month"), F.coalesce("loyalty_tier", F.lit("Unknown")).alias("loyalty_tier"),
    )
    lines = _shop(items).join(_shop(products).select("product_sk", "category_name"), "product_sk", "left").groupBy(
        "order_sk", F.coalesce("category_name", F.lit("Unknown")).alias("category_name")
    ).agg(F.sum("quantity").alias("units"), F.sum(F.coalesce("total_price", F.lit(0))).alias("revenue"))
    levels = ("month", "category_name", "loyalty_tier")
    kept = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in levels])
    return lines.join(order, "order_sk").cube(*levels).agg(
        kept.alias("grouped_by"), F.count_distinct("order_id").alias("orders"), F.count_distinct("customer_id").alias("customers"),
        F.sum("units").cast("long").alias("units"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
    ).where("orders > 0").select("grouped_by", *levels, "orders", "customers", "units", "revenue")
