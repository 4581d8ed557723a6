"""Which shop customers will order again: a purchase-timing model.

A customer's past says when the next order is due: how long ago the last one
was, how many there were lately, and how far apart they usually are. The model
learns this from earlier periods, each seen from its first day on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import ts_lit
from shelfwise.session import shared_dir

HORIZON_MONTHS = 3
PERIODS = 6  # earlier periods to learn from, one after the other
FEATURES = ("recency", "orders", "lately", "last_year", "gap", "due")


def months_after(day: dt.date, months: int) -> dt.date:
    """The first of the month that many months later."""
    month = day.year * 12 + day.month - 1 + months
    return dt.date(month // 12, month % 12 + 1, 1)


def order_timing(orders: DataFrame, starts: list[dt.date]) -> DataFrame:
    """One row per customer and start day with orders before it: their timing, and whether one came in the next months.

    Each order is looked at from every start day at once, so the orders are
    shuffled one time, as partial sums per customer and day.
    """
    periods = F.array(*[
        F.struct(ts_lit(s).alias("start"), ts_lit(months_after(s, HORIZON_MONTHS)).alias("end")) for s in starts
    ])
    seen = orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL").select(
        "customer_id", "order_date", F.explode(periods).alias("p")
    ).where("order_date < p.end").select("customer_id", "order_date", "p.start")
    before, days = F.col("order_date") < F.col("start"), F.datediff("start", "order_date")
    timing = seen.groupBy("customer_id", "start").agg(
        F.count_if(before).alias("orders_before"),
        F.count_if(~before).alias("orders_after"),
        F.min(F.when(before, days)).alias("recency"),
        F.max(F.when(before, days)).alias("age"),
        F.count_if(before & (days <= 90)).alias("lately"),
        F.count_if(before & (days <= 365)).alias("last_year"),
    ).where("orders_before > 0")
    gap = (F.col("age") - F.col("recency") + 30) / F.col("orders_before")
    return timing.select(
        "customer_id", "start", "orders_before", (F.col("orders_after") > 0).alias("ordered_again"),
        F.log1p("recency").alias("recency"), F.log1p("orders_before").alias("orders"), F.log1p("lately").alias("lately"),
        F.log1p("last_year").alias("last_year"), F.log1p(gap).alias("gap"), F.log1p(F.col("recency") / gap).alias("due"),
    )


def repurchase_prediction(orders: DataFrame, start: dt.date, periods: int = PERIODS) -> DataFrame:
    """The customers who ordered before ``start``, whether they do so again in the three months after, and a score.

    ``score`` (0 to 1) comes from a logistic regression on the periods before
    ``start``; orders from that day on are never learned from. Where the
    customers of all earlier periods behaved alike, everyone scores their share.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    shared_dir(orders.sparkSession)
    starts = [months_after(start, -HORIZON_MONTHS * k) for k in range(periods + 1)]
    timing = order_timing(orders, starts).checkpoint()
    current = timing.where(F.col("start") == ts_lit(start))
    known = timing.where(F.col("start") < ts_lit(start)).withColumn("label", F.col("ordered_again").cast("double"))
    share = known.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return current.select("customer_id", "orders_before", "ordered_again", F.lit(0.5 if share is None else share).alias("score"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(labelCol="label", maxIter=50, regParam=0.001),
    ]).fit(known)
    return model.transform(current).select(
        "customer_id", "orders_before", "ordered_again", vector_to_array("probability")[1].alias("score")
    )
