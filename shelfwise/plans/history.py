"""Analyses over the order version history and the raw extract logs: point-in-
time views, daily status counts, status transitions, RFM segment movement,
late-arriving extract rows and a lookback incremental load.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import date_from_key, trim_spaces, ts_lit, whole_units_between
from shelfwise.operators.incremental import latest_image
from shelfwise.operators.scd2 import current_versions, valid_at
from shelfwise.plans.snapshots import snapshot
from shelfwise.plans.marts import rfm_segment


def order_current_state(order_extracts: DataFrame) -> DataFrame:
    """Latest image of every order by extract run; repeats count once."""
    return latest_image(order_extracts, ["order_id"], "extracted_at")


def orders_as_of(order_extracts: DataFrame, instant: dt.datetime) -> DataFrame:
    """The version of every order valid at ``instant``.

    That version is the last one opened at or before ``instant``, and it only
    depends on images extracted by then; so the log is cut at ``instant``
    first (a filter the scan receives) and the open versions of the shorter
    history are the answer.
    """
    seen = order_extracts.where(F.col("extracted_at") <= ts_lit(instant))
    as_of = current_versions(snapshot("orders", seen))
    return as_of.select("order_id", "status", "total_amount", "valid_from")


def orders_valid_at(order_history: DataFrame, instant: dt.datetime) -> DataFrame:
    """The same view read from a stored history with validity intervals."""
    return valid_at(order_history, instant).select("order_id", "status", "total_amount", "valid_from")


NULL_STATUS = "\u0000"


def _next_midnight_day(ts: F.Column) -> F.Column:
    """The day d whose ending midnight (d + 1 at 00:00) is the first at or after ``ts``."""
    day = F.to_date(ts)
    at_midnight = day.cast("timestamp_ntz") == ts
    return F.when(at_midnight, F.date_sub(day, 1)).otherwise(day)


def daily_status_counts(order_history: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Orders per trimmed status at the midnight ending each day.

    A version valid over [from, to) counts on every day whose ending midnight
    falls inside it. Instead of expanding versions into days, each version adds
    +1 on its first counted day and -1 on the first day it no longer counts;
    the deltas are summed per (status, day) and accumulated along the
    calendar, so the work is linear in versions plus statuses x days.
    """
    # NULL is a status of its own; a sentinel keeps it joinable until the end.
    status = F.coalesce(trim_spaces("status"), F.lit(NULL_STATUS)).alias("status")
    start = order_history.select(status, _next_midnight_day(F.col("valid_from")).alias("day"), F.lit(1).alias("d"))
    stop = order_history.where(F.col("valid_to").isNotNull()).select(
        status, _next_midnight_day(F.col("valid_to")).alias("day"), F.lit(-1).alias("d")
    )
    deltas = start.unionByName(stop).groupBy("status", "day").agg(F.sum("d").alias("d"))
    before = deltas.where(F.col("day") < F.lit(first_day)).groupBy("status").agg(F.sum("d").alias("carry"))
    inside = deltas.where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    spark = order_history.sparkSession
    n_days = (last_day - first_day).days + 1
    days = spark.range(n_days).select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day"))
    statuses = deltas.select("status").distinct()
    grid = statuses.crossJoin(F.broadcast(days))
    filled = grid.join(inside, ["status", "day"], "left").join(before, "status", "left").select(
        "status", "day", F.coalesce(F.col("d"), F.lit(0)).alias("d"), F.coalesce(F.col("carry"), F.lit(0)).alias("carry")
    )
    w = Window.partitionBy("status").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = filled.select(
        "day",
        F.when(F.col("status") != NULL_STATUS, F.col("status")).alias("status"),
        (F.sum("d").over(w) + F.col("carry")).cast("bigint").alias("order_count"),
    )
    return counts.where(F.col("order_count") > 0)


def daily_status_counts_from_log(order_extracts: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Daily status counts straight from the extract log.

    The counts at the last midnight only depend on images extracted by then,
    so the log is cut there first (a filter the scan receives) before the
    history is built.
    """
    last_midnight = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time())
    seen = order_extracts.where(F.col("extracted_at") <= ts_lit(last_midnight))
    return daily_status_counts(snapshot("orders", seen), first_day, last_day)


def status_transitions(order_history: DataFrame) -> DataFrame:
    """Transitions between consecutive versions of each order, with median hours.

    The median is exact: hours are counted per (transition, hour value) and
    the lower middle value is found by a running count over the sorted values
    of each transition, so no group's raw values are ever collected.
    """
    w = Window.partitionBy("order_id").orderBy("valid_from")
    pairs = order_history.select(
        trim_spaces(F.lag("status").over(w)).alias("from_status"),
        trim_spaces("status").alias("to_status"),
        whole_units_between("HOUR", F.lag("valid_from").over(w), F.col("valid_from")).alias("h"),
        F.lag("valid_from").over(w).isNotNull().alias("has_prev"),
    ).where("has_prev")
    per_value = pairs.groupBy("from_status", "to_status", "h").agg(F.count(F.lit(1)).alias("c"))
    g = Window.partitionBy("from_status", "to_status")
    run = Window.partitionBy("from_status", "to_status").orderBy("h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_value.select(
        "from_status", "to_status", "h",
        F.sum("c").over(run).alias("upto"),
        F.sum("c").over(g).alias("n"),
    )
    return ranked.where(F.col("upto") >= F.ceil(F.col("n") / 2)).groupBy("from_status", "to_status").agg(
        F.first("n").cast("bigint").alias("transitions"),
        F.min("h").cast("bigint").alias("median_hours"),
    )


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last days of the months from ``first`` to ``last``, inclusive."""
    out = []
    y, m = first.year, first.month
    while True:
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        end = nxt - dt.timedelta(days=1)
        if end > last:
            return out
        if end >= first:
            out.append(end)
        y, m = nxt.year, nxt.month


def segment_migration(
    spark: SparkSession,
    dim_customers: DataFrame,
    fact_orders: DataFrame,
    first_month_end: dt.date,
    last_month_end: dt.date,
) -> DataFrame:
    """Month-end movement of shop customers between RFM segments.

    Orders are reduced to (customer, month) counts and last days, laid on a
    dense customer x month grid (the month list is a small fixed table), and
    accumulated along each customer's months; the segment at month end e
    uses orders dated before e + 1 day.
    """
    ends = month_ends(first_month_end, last_month_end)
    following = month_ends(ends[-1] + dt.timedelta(days=1), ends[-1] + dt.timedelta(days=31))[:1]
    all_ends = ends + following
    months = spark.createDataFrame([(e,) for e in all_ends], "month_end date")
    orders = fact_orders.where(F.col("_source_system") == "shop").select(
        "customer_sk", date_from_key("date_id").alias("d")
    ).where(F.col("d").isNotNull())
    per_month = orders.groupBy("customer_sk", F.last_day("d").alias("month_end")).agg(
        F.count(F.lit(1)).alias("n"), F.max("d").alias("last_d")
    )
    custs = dim_customers.where(F.col("_source_system") == "shop").select("customer_sk").distinct()
    grid = custs.crossJoin(F.broadcast(months))
    w = Window.partitionBy("customer_sk").orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    early = per_month.where(F.col("month_end") < F.lit(all_ends[0])).groupBy("customer_sk").agg(
        F.sum("n").alias("n0"), F.max("last_d").alias("last0")
    )
    filled = grid.join(per_month, ["customer_sk", "month_end"], "left").join(early, "customer_sk", "left")
    acc = filled.select(
        "customer_sk",
        "month_end",
        (F.coalesce(F.sum("n").over(w), F.lit(0)) + F.coalesce(F.col("n0"), F.lit(0))).alias("frequency"),
        F.greatest(F.max("last_d").over(w), F.col("last0")).alias("last_order_date"),
    )
    recency = F.datediff(F.date_add("month_end", 1), F.col("last_order_date"))
    seg = acc.select("customer_sk", "month_end", rfm_segment(recency, F.col("frequency")).alias("segment"))
    nxt = Window.partitionBy("customer_sk").orderBy("month_end")
    moves = seg.select(
        "month_end",
        F.col("segment").alias("from_segment"),
        F.lead("segment").over(nxt).alias("to_segment"),
    ).where(F.col("to_segment").isNotNull() & F.col("month_end").isin(*ends))
    return moves.groupBy("month_end", "from_segment", "to_segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers")
    )


def run_marks(extracts: DataFrame) -> DataFrame:
    """Per extract run: the greatest updated_at among rows of strictly earlier runs.

    One row per run; the number of runs is set by the extract schedule (a run
    every five minutes), not by the data volume, so the ordered running max
    over runs stays small.
    """
    runs = extracts.groupBy("extracted_at").agg(F.max("updated_at").alias("run_max"))
    w = Window.orderBy("extracted_at").rowsBetween(Window.unboundedPreceding, -1)
    return runs.select("extracted_at", F.max("run_max").over(w).alias("prior_max"))


def late_extract_rows(logs: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows a strict change-time watermark would miss, per extract log."""
    parts = []
    for name, (df, key) in logs.items():
        marks = run_marks(df)
        rows = df.select(F.col(key).cast("bigint").alias("key_id"), "updated_at", "extracted_at").distinct()
        late = rows.join(marks, "extracted_at").where(F.col("updated_at") <= F.col("prior_max"))
        minutes = whole_units_between("MINUTE", F.col("updated_at"), F.col("extracted_at"))
        parts.append(
            late.select(
                F.lit(name).alias("table_name"),
                "key_id",
                "updated_at",
                "extracted_at",
                minutes.cast("bigint").alias("lag_minutes"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def lookback_incremental_load(order_extracts: DataFrame, lookback: dt.timedelta) -> DataFrame:
    """Final state of an incremental load that re-reads a lookback window.

    The load runs at every extract run: it takes rows of that and earlier runs
    with ``updated_at > mark - lookback`` (mark = greatest updated_at loaded
    so far) and upserts the latest image per order. The mark only grows, so a
    row is loaded at its own run or never, and the mark before a run equals
    the greatest updated_at of all earlier runs (rows skipped are below it).
    A loaded row keeps being re-selected until the mark reaches
    ``updated_at + lookback``; an order's final row is the latest-extracted of
    its rows still selected at the last run that selects any of them.

    The "last run before the mark reaches v" lookup is an as-of join against
    the per-run marks: runs are laid out as intervals of constant mark and
    matched by day buckets, which is exact and needs no broadcast.
    """
    marks = run_marks(order_extracts)
    rows = order_extracts.select(
        "order_id", "customer_id", "order_date", "status", "total_amount", "updated_at", "extracted_at"
    ).distinct()
    lb = F.expr(f"INTERVAL {int(lookback.total_seconds())} SECONDS")
    rows = rows.join(marks, "extracted_at")
    loaded = rows.where(
        F.col("prior_max").isNull() | (F.col("updated_at") > F.col("prior_max") - lb)
    ).drop("prior_max")
    # Runs as intervals [start, next start) of their prior mark; the selection
    # window of a row with threshold v = updated_at + lookback ends at the last
    # run whose mark is below v.
    bounds = order_extracts.agg(F.max("extracted_at").alias("t"), F.min("updated_at").alias("u")).first()
    last_run, floor_m = bounds["t"], bounds["u"] - dt.timedelta(seconds=1)
    w = Window.orderBy("extracted_at")
    m = F.coalesce(F.col("prior_max"), ts_lit(floor_m))
    runs = marks.select("extracted_at", m.alias("m"), F.lead(m).over(w).alias("next_m"))
    # A threshold v is first reached at the earliest run with m >= v; the run
    # before it is the last selecting run. Each run owns the half-open mark
    # range (m, next_m]; bucket both sides by day of the mark to join exactly.
    owners = runs.where(F.col("next_m").isNotNull() & (F.col("next_m") > F.col("m"))).select(
        "m", "next_m", F.col("extracted_at").alias("last_sel"),
        F.explode(F.sequence(F.to_date("m"), F.to_date("next_m"))).alias("bucket"),
    )
    thr = loaded.withColumn("v", F.col("updated_at") + lb)
    hit = thr.join(owners, (F.to_date(thr["v"]) == owners["bucket"]) & (thr["v"] > owners["m"]) & (thr["v"] <= owners["next_m"]), "left")
    sel = hit.select(
        *[thr[c] for c in ["order_id", "customer_id", "order_date", "status", "total_amount", "updated_at", "extracted_at"]],
        F.coalesce(F.col("last_sel"), ts_lit(last_run)).alias("until"),
    )
    # Orders are decided by their latest selection end; among rows still
    # selected then, the latest-extracted image wins.
    per_order = Window.partitionBy("order_id")
    final = (
        sel.withColumn("r_star", F.max("until").over(per_order))
        .where(F.col("until") >= F.col("r_star"))
        .drop("until", "r_star")
    )
    return latest_image(final, ["order_id"], "extracted_at")


def lookback_missed(loaded_state: DataFrame, current_state: DataFrame) -> DataFrame:
    """Compare the incremental result with the true latest state of each order."""
    cur = current_state.select(
        "order_id", *[F.col(c).alias(f"cur_{c}") for c in ["status", "total_amount", "updated_at", "extracted_at"]]
    )
    j = loaded_state.join(cur, "order_id", "full")
    same = reduce(
        lambda a, b: a & b,
        [loaded_state[c].eqNullSafe(F.col(f"cur_{c}")) for c in ["status", "total_amount", "updated_at", "extracted_at"]],
    )
    # A loaded row is reported as it was loaded, NULLs included.
    loaded = loaded_state["extracted_at"].isNotNull()

    def reported(c: str) -> Column:
        return F.when(loaded, loaded_state[c]).otherwise(F.col(f"cur_{c}"))

    return j.select(
        "order_id",
        reported("status").alias("status"),
        reported("total_amount").cast("decimal(18,2)").alias("total_amount"),
        reported("updated_at").alias("updated_at"),
        reported("extracted_at").alias("extracted_at"),
        (~same).alias("missed"),
    )
