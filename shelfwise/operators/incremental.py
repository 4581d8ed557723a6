"""Incremental loading: load marks, change filters, keyed upserts, deduplication."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import ts_lit


def high_watermark(target: DataFrame | None, column: str) -> dt.datetime | None:
    """Latest change time already loaded into ``target``; None for an empty target.

    Only one aggregated row reaches the driver.
    """
    if target is None:
        return None
    row = target.agg(F.max(column).alias("mark")).first()
    return None if row is None else row["mark"]


def changed_since(
    df: DataFrame,
    column: str,
    mark: dt.datetime | None,
    lookback: dt.timedelta | None = None,
) -> DataFrame:
    """Rows strictly newer than ``mark`` (minus an optional lookback).

    With no mark (an empty target) every row is selected. The comparison is a
    literal, so Parquet and JDBC scans receive it as a pushed filter.
    """
    if mark is None:
        return df
    if lookback:
        mark = mark - lookback
    return df.where(F.col(column) > ts_lit(mark))


def changed_on_any(df: DataFrame, columns: Sequence[str], mark: dt.datetime | None, alias: str = "changed_at") -> DataFrame:
    """Rows where any of several change times is later than ``mark``.

    NULL times are ignored; ``alias`` holds the greatest of them.
    """
    greatest = F.greatest(*[F.col(c) for c in columns]) if len(columns) > 1 else F.col(columns[0])
    out = df.withColumn(alias, greatest)
    if mark is None:
        return out.where(F.col(alias).isNotNull())
    return out.where(F.col(alias) > ts_lit(mark))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (give a total order).

    The window is partitioned by the key, so the work is spread over the key
    space; each key's rows are sorted independently.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_image(df: DataFrame, keys: Sequence[str], time_column: str) -> DataFrame:
    """Latest image per key by ``time_column``; exact repeats collapse.

    Uses a grouped ``max_by`` over a struct of all columns: a hash aggregate with
    map-side partial aggregation, which keeps a hot key's work spread over the
    map tasks instead of sorting every image of that key in one task. Ties on
    the time column resolve to the greatest whole row, so the result is
    deterministic even when images at one time differ.
    """
    others = [c for c in df.columns if c not in keys]
    ordered = [time_column] + [c for c in others if c != time_column]
    packed = F.struct(*[F.col(c) for c in ordered])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_img"))
    return agg.select(*keys, *[F.col(f"_img.{c}").alias(c) for c in others]).select(*df.columns)


def upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete + insert: drop target rows whose key is in the batch, add the batch.

    Keys compare NULL-safely. The result is a new DataFrame; the caller writes
    it to a new location (Parquet cannot be overwritten while it is read).
    """
    if target is None:
        return batch
    batch_keys = batch.select(*keys).distinct()
    cond = [target[k].eqNullSafe(batch_keys[k]) for k in keys]
    kept = target.join(batch_keys, cond, "left_anti")
    return kept.unionByName(batch.select(*target.columns))
