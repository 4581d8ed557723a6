"""The keyed table rewrites only what changed, once per version; streams that keep their state in one."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from shelfwise.operators.incremental import latest_image
from shelfwise.session import new_work_dir
from shelfwise.sources.keyed_table import KeyedTable
from shelfwise.sources.tables import SCHEMAS

SCHEMA = StructType([StructField("id", LongType()), StructField("at", IntegerType()), StructField("name", StringType())])


def keyed(spark, path, buckets=32):
    return KeyedTable(spark, path, SCHEMA, ["id"], lambda rows: latest_image(rows, ["id"], "at"), buckets)


def contents(table):
    return sorted(((r.id, r.at, r.name) for r in table.read().collect()), key=str)


def buckets_of(path, version):
    return [d for d in os.listdir(f"{path}/version={version}") if d.startswith("key_bucket=")]


def test_upserts_rewrite_only_buckets_with_changed_keys(spark):
    path = new_work_dir(spark, "keyed")
    table = keyed(spark, path)
    assert contents(table) == []
    table.upsert(spark.range(1000).select("id", F.lit(1).alias("at"), F.lit("a").alias("name")), 0)
    changed = spark.createDataFrame([(i, 2, "b") for i in range(0, 1000, 100)] + [(None, 1, "n"), (5, 0, "old")], SCHEMA)
    table.upsert(changed, 1)
    assert len(buckets_of(path, 0)) == 32
    assert len(buckets_of(path, 1)) <= 12
    want = {i: (i, 2, "b") if i % 100 == 0 else (i, 1, "a") for i in range(1000)}
    assert contents(table) == sorted([*want.values(), (None, 1, "n")], key=str)


def test_a_version_counts_once_and_a_stopped_one_is_redone(spark):
    path = new_work_dir(spark, "keyed")
    table = keyed(spark, path)
    table.upsert(spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (2, 1, "a")], SCHEMA), 0)
    # Rows of a writer that stopped before its list was written: no reader sees them.
    spark.createDataFrame([(1, 9, "lost", 3)], "id long, at int, name string, key_bucket int").write.partitionBy(
        "key_bucket").parquet(f"{path}/version=1")
    assert contents(table) == [(1, 1, "a"), (2, 1, "a")]
    table.upsert(spark.createDataFrame([(2, 2, "b")], SCHEMA), 1)
    assert contents(table) == [(1, 1, "a"), (2, 2, "b")]
    table.upsert(spark.createDataFrame([(2, 3, "c")], SCHEMA), 1)  # a replay
    assert contents(table) == [(1, 1, "a"), (2, 2, "b")]
    table.upsert(spark.createDataFrame([], SCHEMA), 2)
    assert contents(table) == [(1, 1, "a"), (2, 2, "b")]


def test_many_upserts_rewrite_each_row_a_few_times(spark):
    path = new_work_dir(spark, "keyed")
    table = keyed(spark, path, buckets=1)
    for v in range(16):
        table.upsert(spark.range(100 * v, 100 * v + 100).select("id", F.lit(v).alias("at"), F.lit("a").alias("name")), v)
    written = sum(spark.read.parquet(f"{path}/version={v}").count() for v in range(16))
    assert written <= 1600 * 5  # all rows each time would be 13,600
    table.upsert(spark.createDataFrame([(3, 99, "b"), (1500, 0, "old")], SCHEMA), 16)
    assert spark.read.parquet(f"{path}/version=16").count() == 2
    want = {i: (i, i // 100, "a") for i in range(1600)} | {3: (3, 99, "b")}
    assert contents(table) == contents(keyed(spark, path, buckets=1)) == sorted(want.values(), key=str)


TEN = dt.datetime(2025, 3, 1, 10)


def minutes(n):
    return TEN + dt.timedelta(minutes=n)


def orders(*rows):
    """(order_id, order_date, minute of the extract run)"""
    return [(o, 7, placed, "PENDING", None, TEN, minutes(run)) for o, placed, run in rows]


def payments(*rows):
    """(payment_id, order_id, payment_date, status)"""
    known = {"payment_id": 0, "order_id": 1, "payment_date": 2, "status": 3}
    other = {"updated_at": TEN, "extracted_at": TEN}
    return [tuple(r[known[f]] if f in known else other.get(f) for f in SCHEMAS["payment_extracts"].fieldNames()) for r in rows]


FIRST = orders((1, TEN, 1), (2, TEN, 1), (3, TEN, 1), (4, None, 1), (5, TEN, 1), (6, TEN, 1))
LATER = orders((5, minutes(-30), 9), (6, minutes(30), 9))  # their time was corrected
PAYMENTS = payments(
    (1, 1, minutes(60), " SUCCESS "), (2, 2, minutes(61), "SUCCESS"), (3, 3, minutes(5), "FAILED"),
    (4, 5, minutes(40), "REFUNDED"), (5, 6, minutes(80), "SUCCESS"), (6, 99, TEN, "SUCCESS"), (7, None, TEN, "SUCCESS"),
)
