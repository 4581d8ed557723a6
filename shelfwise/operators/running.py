"""Running totals over keys of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import shared_dir


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over a row's key up to and including the row, NULLs first.

    A window over a key would put all of its rows into one task. Here ranges of
    rows are summed apart, however long their key, and each range starts from
    what its key had before it. ``keys`` and ``order`` together give a total order.
    """
    shared_dir(df.sparkSession)
    by = [F.col(c).asc_nulls_first() for c in [*keys, *order]]
    ranges = df.repartitionByRange(*by).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(*keys, "_range").agg(F.sum(value).alias("_sum")).withColumn(
        "_start", F.coalesce(F.sum("_sum").over(before), F.lit(0))
    )
    starts = starts.select("_start", F.col("_range").alias("_at"), *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)])
    same = [F.col("_range") == F.col("_at"), *[F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]]
    within = Window.partitionBy("_range", *keys).orderBy(*by[len(keys):]).rowsBetween(Window.unboundedPreceding, 0)
    total = F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0))
    return ranges.join(starts, reduce(Column.__and__, same)).withColumn(name, total).select(*df.columns, name)
