"""Version histories of the four mutable shop entities.

Orders, payments, shipments and returns change in place in the shop database.
Each extract run sees one image per entity; these snapshots keep a version per
change of the columns that matter for the business (status, amounts, carrier,
warehouse, reason).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import MONEY
from shelfwise.operators.scd2 import snapshot_apply, snapshot_versions


@dataclass(frozen=True)
class SnapshotSpec:
    name: str
    extract_table: str
    key: str
    checked: tuple[str, ...]
    columns: tuple[str, ...]
    money: tuple[str, ...] = ()


SNAPSHOTS = {
    "orders": SnapshotSpec(
        "order_snapshot",
        "order_extracts",
        "order_id",
        ("status", "total_amount"),
        ("order_id", "customer_id", "order_date", "status", "total_amount"),
        ("total_amount",),
    ),
    "payments": SnapshotSpec(
        "payment_snapshot",
        "payment_extracts",
        "payment_id",
        ("status", "amount"),
        ("payment_id", "order_id", "payment_method", "amount", "payment_date", "status"),
        ("amount",),
    ),
    "shipments": SnapshotSpec(
        "shipment_snapshot",
        "shipment_extracts",
        "shipment_id",
        ("status", "carrier", "warehouse_id"),
        ("shipment_id", "order_id", "warehouse_id", "shipment_date", "carrier", "status"),
    ),
    "returns": SnapshotSpec(
        "return_snapshot",
        "return_extracts",
        "return_id",
        ("status", "reason"),
        ("return_id", "order_id", "customer_id", "return_date", "reason", "status"),
    ),
}


def _typed(spec: SnapshotSpec, df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.col(c).cast(MONEY) for c in spec.money}) if spec.money else df


def snapshot(entity: str, extracts: DataFrame) -> DataFrame:
    """Whole history of an entity from its extract log, in one pass."""
    spec = SNAPSHOTS[entity]
    return _typed(spec, snapshot_versions(extracts, spec.key, spec.checked, spec.columns))


def snapshot_increment(
    entity: str,
    history: DataFrame | None,
    extracts: DataFrame,
    mark: dt.datetime | None,
) -> DataFrame:
    """Stored history advanced by the extract runs after ``mark``, the last one applied to it."""
    spec = SNAPSHOTS[entity]
    out = snapshot_apply(history, extracts, spec.key, spec.checked, spec.columns, mark)
    return _typed(spec, out)
