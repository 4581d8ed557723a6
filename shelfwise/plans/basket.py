"""Basket feed analytics: product popularity and reach, reorder behaviour, user
ordering rhythm, and a learned reorder score for train-set users.

The basket feed has one very popular product (in most baskets), so every
per-product aggregate relies on map-side partial aggregation, and per-user
work is keyed by user, never by product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import new_work_dir, shared_dir

# Relative standard error target of the distinct-count sketches (log2 of the
# number of HLL buckets); 2^14 buckets give about 0.8% error, and small sets
# stay in the sketch's exact list mode.
HLL_LG_K = 14


def top_basket_products(lines: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products in the most basket lines (ties to the smaller id).

    The top-k is taken with a distributed ordered limit over the per-product
    counts; only ``k`` rows are then joined to the product names.
    """
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"))
    top = counts.orderBy(F.col("line_count").desc(), F.col("product_id").asc()).limit(k)
    names = products.select("product_id", "product_name").dropDuplicates(["product_id"])
    ranked = top.join(names, "product_id", "left")
    w = Window.orderBy(F.col("line_count").desc(), F.col("product_id").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "product_id",
        "product_name",
        F.col("line_count").cast("bigint"),
    )


def product_reorder_rates(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Share of distinct basket lines that were reorders, per product."""
    valid = lines.where(F.col("reordered").isin(0, 1)).distinct()
    per = valid.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reordered") == 1).alias("reorders")
    )
    dept = products.select("product_id", "department_name").dropDuplicates(["product_id"])
    return per.join(dept, "product_id", "left").select(
        "product_id",
        "department_name",
        F.col("lines").cast("bigint"),
        F.col("reorders").cast("bigint"),
        (F.col("reorders") / F.col("lines")).cast("double").alias("reorder_rate"),
    )


def basket_user_profiles(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order count, last order number, mean gap and mean basket size per user."""
    per_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.max("order_number").alias("last_order_number"),
        F.avg("days_since_prior_order").alias("mean_days_between"),
    )
    sizes = lines.distinct().groupBy("order_id").agg(F.count(F.lit(1)).alias("size"))
    order_users = orders.select("order_id", "user_id")
    baskets = sizes.join(order_users, "order_id").groupBy("user_id").agg(
        F.sum("size").alias("lines"), F.count(F.lit(1)).alias("with_lines")
    )
    return per_user.join(baskets, "user_id", "left").select(
        "user_id",
        F.col("orders").cast("bigint"),
        F.col("last_order_number").cast("int"),
        F.col("mean_days_between").cast("double"),
        (F.col("lines") / F.col("with_lines")).cast("double").alias("mean_basket_size"),
    )


def approx_product_reach(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Approximate distinct users per product with mergeable HLL sketches."""
    j = lines.select("order_id", "product_id").join(orders.select("order_id", "user_id"), "order_id")
    sk = j.groupBy("product_id").agg(F.hll_sketch_agg("user_id", HLL_LG_K).alias("s"))
    return sk.select("product_id", F.hll_sketch_estimate("s").cast("bigint").alias("approx_users"))


def approx_daily_customers(current_orders: DataFrame) -> DataFrame:
    """Approximate distinct customers ordering each day (HLL sketches)."""
    d = current_orders.where(F.col("order_date").isNotNull()).select(
        F.to_date("order_date").alias("day"), "customer_id"
    )
    sk = d.groupBy("day").agg(F.hll_sketch_agg("customer_id", HLL_LG_K).alias("s"))
    return sk.select("day", F.hll_sketch_estimate("s").cast("bigint").alias("approx_customers"))


def approx_order_value_quantiles(current_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of order totals per month.

    ``percentile_approx`` returns values present in the data with a rank
    error of at most count / accuracy.
    """
    d = current_orders.where(F.col("total_amount").isNotNull() & F.col("order_date").isNotNull())
    q = d.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select(
        F.col("year").cast("int"), F.col("month").cast("int"),
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


# ------------------------------------------------------- bought together


def products_bought_together(lines: DataFrame, products: DataFrame, least_share: float = 0.001) -> DataFrame:
    """Pairs of products that share at least ``least_share`` of all baskets, a row per direction.

    A pair is no more frequent than either product, so rare products are dropped
    before any pair is built. Baskets hold few products on average, which bounds
    how many are frequent: at most their mean size over ``least_share``. That set
    is broadcast, and no basket contributes more than it to its pairs. Pairs are
    counted where they are built, before the shuffle.
    """
    spark = lines.sparkSession
    shared_dir(spark)
    items = lines.select("order_id", "product_id").distinct().checkpoint()
    baskets = items.select("order_id").distinct().count()
    least = F.lit(least_share) * baskets - 1e-6  # a share such as 0.001 isn't exact
    frequent = items.groupBy("product_id").agg(F.count("*").alias("baskets")).where(F.col("baskets") >= least).checkpoint()
    held = items.join(F.broadcast(frequent.select("product_id")), "product_id").groupBy("order_id").agg(
        F.sort_array(F.collect_list("product_id")).alias("held")
    )
    firsts = held.where(F.size("held") > 1).select("held", F.posexplode("held").alias("at", "a"))
    pairs = firsts.select("a", F.explode(F.slice("held", F.col("at") + 2, F.size("held"))).alias("b"))
    counted = pairs.groupBy("a", "b").agg(F.count("*").alias("n")).where(F.col("n") >= least)

    both = F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y")))
    names = products.select("product_id", "product_name")
    facts = F.broadcast(frequent.join(names, "product_id", "left"))
    first = facts.select(F.col("product_id").alias("x"), F.col("product_name"), F.col("baskets").alias("with_x"))
    second = facts.select(F.col("product_id").alias("y"), F.col("product_name").alias("with_product_name"), F.col("baskets").alias("with_y"))
    return counted.select("n", F.inline(both)).join(first, "x").join(second, "y").select(
        F.col("x").alias("product_id"), F.col("y").alias("with_product_id"), "product_name", "with_product_name",
        F.col("n").alias("pair_baskets"), (F.col("n") / baskets).alias("support"), (F.col("n") / F.col("with_x")).alias("confidence"),
        (F.col("n").cast("double") * baskets / (F.col("with_x").cast("double") * F.col("with_y"))).alias("lift"),
    )


# --------------------------------------------------------- reorder prediction

FEATURES = (
    "times_bought",
    "user_orders",
    "buy_share",
    "orders_since_last",
    "mean_cart_position",
    "product_reorder_rate",
    "product_buyers_log",
    "user_reorder_rate",
)


def reorder_candidates(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """(user, product) pairs bought in prior orders of users with a train order,
    with the label (1 when the train order holds the product) and features.

    Lines are dealt out by user once, which serves what is known of each pair,
    its label and the user's own habits. A popular product only adds
    partial-aggregation work, never a fan-out.
    """
    is_prior, is_train = F.col("eval_set") == "prior", F.col("eval_set") == "train"
    baskets = orders.where(is_prior | is_train).select("order_id", "user_id", "order_number", "eval_set")
    user = baskets.groupBy("user_id").agg(
        F.count_if(is_prior).alias("user_orders"),
        F.max(F.when(is_prior, F.col("order_number"))).alias("user_last_number"),
        F.count_if(is_train).alias("train_orders"),
    ).where("user_orders > 0 AND train_orders > 0")
    reordered = F.when(is_prior, F.col("reordered"))
    # A task groups its lines several times over and holds all of that at once, so it gets a quarter of the usual share.
    shares = 4 * int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pair = lines.join(baskets, "order_id").repartition(shares, "user_id").groupBy("user_id", "product_id").agg(
        F.count_distinct(F.when(is_prior, F.col("order_id"))).alias("times_bought"),
        F.max(F.when(is_prior, F.col("order_number"))).alias("last_bought"),
        F.avg(F.when(is_prior, F.col("add_to_cart_order"))).alias("mean_cart_position"),
        F.sum(reordered).alias("reordered"),
        F.count(reordered).alias("lines"),
        F.max(is_train.cast("double")).alias("label"),
    )
    of_user = Window.partitionBy("user_id")
    user_lines = F.sum("lines").over(of_user)
    habits = pair.withColumn(
        "user_reorder_rate", F.when(user_lines > 0, F.sum("reordered").over(of_user) / user_lines).otherwise(0.0)
    )
    prod = lines.join(baskets.where(is_prior).select("order_id"), "order_id").groupBy("product_id").agg(
        F.avg(F.when(F.col("reordered").isin(0, 1), F.col("reordered")).cast("double")).alias("product_reorder_rate"),
        F.count(F.lit(1)).alias("product_lines"),
    )
    return habits.where("times_bought > 0").join(user, "user_id").join(prod, "product_id").select(
        "user_id",
        "product_id",
        "label",
        F.col("times_bought").cast("double").alias("times_bought"),
        F.col("user_orders").cast("double").alias("user_orders"),
        (F.col("times_bought") / F.col("user_orders")).alias("buy_share"),
        (F.col("user_last_number") - F.col("last_bought")).cast("double").alias("orders_since_last"),
        F.col("mean_cart_position").cast("double"),
        F.coalesce(F.col("product_reorder_rate"), F.lit(0.0)).alias("product_reorder_rate"),
        F.log1p(F.col("product_lines").cast("double")).alias("product_buyers_log"),
        "user_reorder_rate",
    )


def user_split(user_col: str, train_percent: int = 80, seed: int = 17) -> F.Column:
    """A deterministic pseudo-random user split: True for the learning share.

    Hashing the user id keeps the split stable across retries and re-plans.
    """
    return F.pmod(F.xxhash64(F.col(user_col), F.lit(seed)), F.lit(100)) < train_percent


def reorder_prediction(orders: DataFrame, lines: DataFrame, train_percent: int = 80) -> DataFrame:
    """Learn a reorder model on 80% of train-set users and score the rest.

    A logistic regression (Spark ML, distributed training) over standardised
    per-pair, per-user and per-product features. Returns (user_id,
    product_id, score) for every candidate of the held-out users.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    # Fitting and scoring both read the candidates; store them once in the
    # shared folder instead of recomputing the feature joins.
    spark = orders.sparkSession
    path = new_work_dir(spark, "reorder_candidates")
    reorder_candidates(orders, lines).withColumn("_learn", user_split("user_id", train_percent)).write.parquet(path)
    cand = spark.read.parquet(path)
    learn = cand.where("_learn")
    score = cand.where(~F.col("_learn"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.001),
        ]
    )
    model = pipeline.fit(learn)
    scored = model.transform(score)
    return scored.select(
        "user_id", "product_id", vector_to_array("probability")[1].cast("double").alias("score")
    )


def roc_auc(scored: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of scores against 0/1 labels (distributed)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    j = scored.join(labels, ["user_id", "product_id"]).select(
        F.col("score").alias("rawPrediction"), F.col("label").cast("double")
    )
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(j)
