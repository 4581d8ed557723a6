"""Incremental loading jobs: load marks, change selection, keyed merges, and
version histories maintained run by run from stored state.

Every stored step is written under a fresh folder and read back, so the next
step starts from storage instead of an ever-growing query plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfwise.functions.columns import ts_lit
from shelfwise.operators.incremental import changed_since, high_watermark, latest_image, upsert
from shelfwise.operators.scd2 import opening_images
from shelfwise.plans.snapshots import SNAPSHOTS, snapshot, snapshot_increment
from shelfwise.sources.keyed_table import KeyedTable

Store = Callable[[DataFrame, str], DataFrame]


def load_marks(tables: dict[str, DataFrame], loaded_before: dt.datetime) -> DataFrame:
    """Load mark of each table after loading its rows changed before a time.

    The mark is the greatest change time loaded, NULL for a table that loaded
    nothing; an empty target has no mark, so its next run loads everything.
    """
    parts = [
        df.where(F.col("updated_at") < ts_lit(loaded_before))
        .agg(F.max("updated_at").alias("mark"))
        .select(F.lit(name).alias("table_name"), "mark")
        for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def customer_changes(customers: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Customer images strictly newer than the mark (all rows without a mark)."""
    return changed_since(customers, "updated_at", mark)


def merge_customers(store: Store, customers: DataFrame, split_at: dt.datetime) -> DataFrame:
    """Merge the images changed after ``split_at`` into the table as of then.

    The target holds the latest image per customer up to ``split_at``; the
    batch the latest image per customer after it. The merged table is stored,
    then the same batch is merged again into the stored table to show that a
    replay changes nothing.
    """
    cut = ts_lit(split_at)
    target = latest_image(customers.where(F.col("updated_at") <= cut), ["customer_id"], "updated_at")
    batch = latest_image(customers.where(F.col("updated_at") > cut), ["customer_id"], "updated_at")
    merged = store(upsert(target, batch, ["customer_id"]), "customers_merged")
    return store(upsert(merged, batch, ["customer_id"]), "customers_replayed")


def resume_snapshot(store: Store, entity: str, extracts: DataFrame, stop: dt.datetime) -> DataFrame:
    """Build a history in two runs split at ``stop`` and re-run the second.

    The first run stores the history of images before the stop; the second
    starts from that stored history with the remaining images; re-running the
    second run on its own output rejects every image as already applied.
    """
    before = extracts.where(F.col("extracted_at") < ts_lit(stop))
    after = extracts.where(F.col("extracted_at") >= ts_lit(stop))
    first = store(snapshot_increment(entity, None, before, None), f"{entity}_run1")
    mark = high_watermark(before, "extracted_at")
    second = store(snapshot_increment(entity, first, after, mark), f"{entity}_run2")
    mark = high_watermark(after, "extracted_at") or mark
    return store(snapshot_increment(entity, second, after, mark), f"{entity}_rerun2")


def month_starts(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    """First instants of the calendar months spanning ``first`` to ``last``."""
    y, m = first.year, first.month
    out = []
    while dt.datetime(y, m, 1) <= last:
        out.append(dt.datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def snapshot_by_runs(path: str, entity: str, extracts: DataFrame, buckets: int = 16) -> DataFrame:
    """Apply extract runs in time order, storing the history under ``path`` after each step.

    A step applies the runs of one calendar month, in run order, to the
    history stored by the previous step; the rules are exactly those of the
    bulk snapshot, so the final history equals it. Versions are stored by the
    image that opens them, since each ends where the next one opens. So a step
    writes about as much as it brings, not the whole history again. Replaying
    the last step on the stored result changes nothing.
    """
    spec = SNAPSHOTS[entity]
    bounds = extracts.agg(F.min("extracted_at").alias("lo"), F.max("extracted_at").alias("hi")).first()
    if bounds["lo"] is None:
        return snapshot(entity, extracts)
    schema = StructType([StructField(c, extracts.schema[c].dataType) for c in (*spec.columns, "extracted_at")])
    history = KeyedTable(extracts.sparkSession, path, schema, [spec.key],
                         lambda images: opening_images(images, spec.key, spec.checked, spec.columns), buckets)
    starts = month_starts(bounds["lo"], bounds["hi"])
    step = extracts
    for i, start in enumerate(starts):
        step = extracts.where(F.col("extracted_at") >= ts_lit(start))
        if i + 1 < len(starts):
            step = step.where(F.col("extracted_at") < ts_lit(starts[i + 1]))
        history.upsert(step, i)
    history.upsert(step, len(starts))
    return snapshot(entity, history.read())


def stored(spark: SparkSession, new_dir: Callable[[str], str]) -> Store:
    """A ``store`` function writing each table to a fresh folder and reading it back."""

    def _store(df: DataFrame, name: str) -> DataFrame:
        path = new_dir(name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    return _store
