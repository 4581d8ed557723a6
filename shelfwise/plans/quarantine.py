"""Publishing shop facts only where they pass their checks.

Every row is judged once and stored whole, as ``published`` or ``held``; a held
row names the columns with a finding. Whatever belongs to a held order is held too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import SHOP, surrogate_key

KEYS = {
    "fact_orders": "order_sk",
    "fact_order_items": "order_item_sk",
    "fact_payments": "payment_sk",
    "fact_shipments": "shipment_sk",
    "fact_returns": "return_sk",
}


def _outside(column: str, domain: list[str]) -> Column:
    return F.col(column).isNull() | ~F.col(column).isin(*domain)


def _judged(rows: DataFrame, findings: dict[str, Column]) -> DataFrame:
    """Adds ``findings``, the columns with one, and ``state``."""
    named = [F.when(F.coalesce(found, F.lit(False)), F.lit(column)) for column, found in findings.items()]
    return rows.withColumn("findings", F.array_compact(F.array(*named))).withColumn(
        "state", F.when(F.size("findings") == 0, "published").otherwise("held")
    )


def _known(rows: DataFrame, ids: DataFrame, label_key: str, column: str) -> DataFrame:
    """Marks in ``_known`` the rows whose key is that of a source row."""
    known = ids.select(surrogate_key(SHOP, label_key).alias(column)).distinct().withColumn("_known", F.lit(True))
    return rows.join(known, column, "left")


def load_checked(
    spark: SparkSession, root: str, facts: dict[str, DataFrame], products: DataFrame, warehouses: DataFrame, domains: dict[str, list[str]]
) -> DataFrame:
    """Stores each fact under ``root``, split into ``state=published`` and ``state=held``.

    ``domains`` lists the allowed values of the facts' status, method, carrier
    and reason columns. Returns the findings: ``table_name``, ``row_sk``,
    ``column_name``.
    """

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.partitionBy("state").parquet(f"{root}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{root}/{name}")

    orders = facts["fact_orders"].where(F.col("_source_system") == SHOP)
    held = {"fact_orders": stored(_judged(orders, {
        "customer_sk": F.col("customer_sk").isNull(),
        "total_amount": F.col("total_amount") < 0,
        "order_status": _outside("order_status", domains["order_status"]),
    }), "fact_orders")}
    published = held["fact_orders"].where("state = 'published'").select("order_sk", F.lit(True).alias("_published"))

    lines = facts["fact_order_items"].where(F.col("_source_system") == SHOP)
    parts = {
        "fact_order_items": (_known(lines, products, "product_id", "product_sk"), {"product_sk": F.col("_known").isNull()}),
        "fact_payments": (facts["fact_payments"], {}),
        "fact_shipments": (_known(facts["fact_shipments"], warehouses, "warehouse_id", "warehouse_sk"), {"warehouse_sk": F.col("_known").isNull()}),
        "fact_returns": (facts["fact_returns"], {}),
    }
    for name, (rows, findings) in parts.items():
        findings["order_sk"] = F.col("_published").isNull()
        findings |= {c: _outside(c, domain) for c, domain in domains.items() if c in rows.columns}
        judged = _judged(rows.join(published, "order_sk", "left"), findings)
        held[name] = stored(judged.select(*facts[name].columns, "findings", "state"), name)
    return reduce(DataFrame.unionByName, [
        rows.where("state = 'held'").select(
            F.lit(name).alias("table_name"), F.col(KEYS[name]).alias("row_sk"), F.explode("findings").alias("column_name")
        )
        for name, rows in held.items()
    ])
