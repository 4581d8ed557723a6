"""Silver facts: current rows from open versions, full version histories, and
the order line fact over both feeds.

Facts carry surrogate keys only; they are not pre-joined to dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import (
    BASKET,
    MONEY,
    SHOP,
    date_key,
    surrogate_key,
    trim_spaces,
)
from shelfwise.operators.scd2 import current_versions, version_intervals


def fact_orders(bronze_orders: DataFrame, basket_orders: DataFrame) -> DataFrame:
    """Current orders: shop open versions, basket orders with placeholders."""
    shop = current_versions(bronze_orders).select(
        surrogate_key(SHOP, "order_id").alias("order_sk"),
        F.lit(SHOP).alias("_source_system"),
        F.col("order_id").cast("string").alias("natural_order_id"),
        surrogate_key(SHOP, "customer_id").alias("customer_sk"),
        date_key("order_created_at").alias("date_id"),
        trim_spaces("order_status").alias("order_status"),
        F.col("total_amount").cast(MONEY).alias("total_amount"),
    )
    basket = basket_orders.select(
        surrogate_key(BASKET, "order_id").alias("order_sk"),
        F.lit(BASKET).alias("_source_system"),
        F.col("order_id").cast("string").alias("natural_order_id"),
        surrogate_key(BASKET, "user_id").alias("customer_sk"),
        F.lit(0).cast("int").alias("date_id"),
        F.lit("N/A").alias("order_status"),
        F.lit(0).cast(MONEY).alias("total_amount"),
    )
    return shop.unionByName(basket)


def shop_order_items(bronze_lines: DataFrame) -> DataFrame:
    """Shop lines merged per (order, product).

    Quantity sums with NULL ignored (1 when all are NULL), the unit price is
    the greatest, and the total sums the subtotals. A plain grouped aggregate:
    map-side partial aggregation absorbs a hot pair before the shuffle.
    """
    merged = bronze_lines.groupBy("order_id", "product_id").agg(
        F.sum("quantity").alias("q"),
        F.max("unit_price").alias("unit_price"),
        F.sum("subtotal").alias("total_price"),
    )
    return merged.select(
        surrogate_key(SHOP, "order_id", "product_id").alias("order_item_sk"),
        surrogate_key(SHOP, "order_id").alias("order_sk"),
        surrogate_key(SHOP, "product_id").alias("product_sk"),
        F.lit(SHOP).alias("_source_system"),
        F.coalesce(F.col("q"), F.lit(1)).cast("bigint").alias("quantity"),
        F.col("unit_price").cast(MONEY).alias("unit_price"),
        F.col("total_price").cast(MONEY).alias("total_price"),
        F.lit(None).cast("int").alias("add_to_cart_order"),
        F.lit(None).cast("int").alias("is_reordered"),
    )


def basket_order_items(basket_lines: DataFrame) -> DataFrame:
    """Basket lines one per row: quantity 1, no prices, cart position kept."""
    return basket_lines.select(
        surrogate_key(BASKET, "order_id", "product_id").alias("order_item_sk"),
        surrogate_key(BASKET, "order_id").alias("order_sk"),
        surrogate_key(BASKET, "product_id").alias("product_sk"),
        F.lit(BASKET).alias("_source_system"),
        F.lit(1).cast("bigint").alias("quantity"),
        F.lit(None).cast(MONEY).alias("unit_price"),
        F.lit(None).cast(MONEY).alias("total_price"),
        F.col("add_to_cart_order").cast("int").alias("add_to_cart_order"),
        F.col("reordered").cast("int").alias("is_reordered"),
    )


def fact_order_items(bronze_lines: DataFrame, basket_lines: DataFrame) -> DataFrame:
    """Order lines of both feeds in one fact."""
    return shop_order_items(bronze_lines).unionByName(basket_order_items(basket_lines))


def fact_payments(bronze_payments: DataFrame) -> DataFrame:
    """Current payments from the open payment versions."""
    return current_versions(bronze_payments).select(
        surrogate_key(SHOP, "payment_id").alias("payment_sk"),
        surrogate_key(SHOP, "order_id").alias("order_sk"),
        F.col("payment_id").cast("string").alias("natural_payment_id"),
        F.col("order_id").cast("string").alias("natural_order_id"),
        date_key("payment_created_at").alias("date_id"),
        F.col("payment_amount").cast(MONEY).alias("payment_amount"),
        trim_spaces("payment_method").alias("payment_method"),
        trim_spaces("payment_status").alias("payment_status"),
        F.col("payment_created_at"),
    )


def fact_shipments(bronze_shipments: DataFrame) -> DataFrame:
    """Current shipments from the open shipment versions."""
    return current_versions(bronze_shipments).select(
        surrogate_key(SHOP, "shipment_id").alias("shipment_sk"),
        surrogate_key(SHOP, "order_id").alias("order_sk"),
        surrogate_key(SHOP, "warehouse_id").alias("warehouse_sk"),
        F.col("shipment_id").cast("string").alias("natural_shipment_id"),
        F.col("order_id").cast("string").alias("natural_order_id"),
        F.col("warehouse_id").cast("string").alias("natural_warehouse_id"),
        date_key("shipment_date").alias("date_id"),
        trim_spaces("carrier").alias("carrier"),
        trim_spaces("shipment_status").alias("shipment_status"),
        F.col("shipment_date"),
    )


def fact_returns(bronze_returns: DataFrame) -> DataFrame:
    """Current returns from the open return versions."""
    return current_versions(bronze_returns).select(
        surrogate_key(SHOP, "return_id").alias("return_sk"),
        surrogate_key(SHOP, "order_id").alias("order_sk"),
        surrogate_key(SHOP, "customer_id").alias("customer_sk"),
        F.col("return_id").cast("string").alias("natural_return_id"),
        F.col("order_id").cast("string").alias("natural_order_id"),
        date_key("return_date").alias("date_id"),
        trim_spaces("return_reason").alias("return_reason"),
        trim_spaces("return_status").alias("return_status"),
        F.col("return_date"),
    )


def _history(bronze: DataFrame, key: str, *cols) -> DataFrame:
    v = version_intervals(bronze)
    return v.select(
        surrogate_key(SHOP, key, "scd_id").alias("event_sk"),
        *cols,
        "valid_from",
        "valid_to_ts",
        "is_current_status",
    )


def fact_orders_history(bronze_orders: DataFrame) -> DataFrame:
    """Every order version with a closed interval end and an open flag."""
    return _history(
        bronze_orders,
        "order_id",
        surrogate_key(SHOP, "order_id").alias("order_sk"),
        surrogate_key(SHOP, "customer_id").alias("customer_sk"),
        F.col("order_id").cast("string").alias("natural_order_id"),
        trim_spaces("order_status").alias("order_status"),
        F.col("total_amount").cast(MONEY).alias("total_amount"),
    )


def fact_payment_history(bronze_payments: DataFrame) -> DataFrame:
    """Every payment version with a closed interval end and an open flag."""
    return _history(
        bronze_payments,
        "payment_id",
        surrogate_key(SHOP, "payment_id").alias("payment_sk"),
        surrogate_key(SHOP, "order_id").alias("order_sk"),
        F.col("payment_id").cast("string").alias("natural_payment_id"),
        F.col("payment_amount").cast(MONEY).alias("payment_amount"),
        trim_spaces("payment_method").alias("payment_method"),
        trim_spaces("payment_status").alias("payment_status"),
    )


def fact_shipment_history(bronze_shipments: DataFrame) -> DataFrame:
    """Every shipment version with a closed interval end and an open flag."""
    return _history(
        bronze_shipments,
        "shipment_id",
        surrogate_key(SHOP, "shipment_id").alias("shipment_sk"),
        surrogate_key(SHOP, "order_id").alias("order_sk"),
        surrogate_key(SHOP, "warehouse_id").alias("warehouse_sk"),
        F.col("shipment_id").cast("string").alias("natural_shipment_id"),
        trim_spaces("carrier").alias("carrier"),
        trim_spaces("shipment_status").alias("shipment_status"),
    )


def fact_returns_history(bronze_returns: DataFrame) -> DataFrame:
    """Every return version with a closed interval end and an open flag."""
    return _history(
        bronze_returns,
        "return_id",
        surrogate_key(SHOP, "return_id").alias("return_sk"),
        surrogate_key(SHOP, "order_id").alias("order_sk"),
        surrogate_key(SHOP, "customer_id").alias("customer_sk"),
        F.col("return_id").cast("string").alias("natural_return_id"),
        F.col("order_id").cast("string").alias("natural_order_id"),
        trim_spaces("return_reason").alias("return_reason"),
        trim_spaces("return_status").alias("return_status"),
    )
