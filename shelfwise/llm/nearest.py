"""Exact top-k search by inner product with a KD-tree per shard.

Vectors are dealt into shards, queries into blocks, and each block meets each
shard in one task. The shard's vectors are split at the median of their widest
dimension until leaves are small, each with a tight bounding box. No vector in a
box can score more than the box's best corner, so a query visits leaves from the
best corner down and stops at the first that can't beat its k-th score. A first
pass over one shard per block gives every query a k-th score to start from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import Stages, table

SHARD_VECTORS, BLOCK_QUERIES, LEAF_VECTORS = 8192, 1024, 256


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each component x as ``floor(scale * x)``; NULL if the vector or a component is missing or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def leaves(vectors: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Splits rows at the median of their widest dimension until at most ``LEAF_VECTORS`` are left together."""
    if len(rows) <= LEAF_VECTORS:
        return [rows]
    widest = np.ptp(vectors[rows], axis=0).argmax()
    order = rows[np.argsort(vectors[rows, widest], kind="stable")]
    return leaves(vectors, order[: len(order) // 2]) + leaves(vectors, order[len(order) // 2 :])


def best_in_shard(
    queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's k best vectors, by score and then smaller id; ``-inf`` where there are fewer.

    Only scores of at least ``least`` are looked for. A query's own id takes no part.
    """
    scores = np.full((len(queries), k), -np.inf)
    found = np.zeros((len(queries), k), np.int64)
    boxes = leaves(vectors, np.arange(len(vectors)))
    low = np.stack([vectors[b].min(axis=0) for b in boxes])
    high = np.stack([vectors[b].max(axis=0) for b in boxes])
    corner = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-corner, axis=1, kind="stable")
    for turn in range(len(boxes)):
        leaf = order[:, turn]
        bar = np.maximum(scores[:, -1], least)
        open_ = corner[np.arange(len(queries)), leaf] >= bar
        if not open_.any():
            break
        for b in np.unique(leaf[open_]):
            q = np.flatnonzero(open_ & (leaf == b))
            got = queries[q] @ vectors[boxes[b]].T
            got[query_ids[q][:, None] == ids[boxes[b]][None, :]] = -np.inf
            better = (got >= bar[q][:, None]) & (got > -np.inf)
            for i in np.flatnonzero(better.any(axis=1)):
                score = np.append(scores[q[i]], got[i, better[i]])
                name = np.append(found[q[i]], ids[boxes[b]][better[i]])
                top = np.lexsort((name, -score))[:k]
                scores[q[i]], found[q[i]] = score[top], name[top]
    return scores, found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _each(n: int) -> Column:
    """A row for every number below n."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def _search(k: int):
    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(queries) or not len(shard):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        names = queries["query_id"].to_numpy()
        scores, found = best_in_shard(
            _matrix(queries["v"]), names, queries["least"].to_numpy(), _matrix(shard["v"]), shard["vec_id"].to_numpy(), k
        )
        real = scores > -np.inf
        return pa.table(
            {"query_id": np.repeat(names, k)[real.ravel()], "vec_id": found[real], "score": scores[real].astype(np.int64)}
        )

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the k best vectors for each query, exactly.

    ``vectors`` has ``vec_id`` and ``v``, whole numbers as doubles. Rows with a
    NULL id or vector take no part. A repeated id stands for one vector, the
    smallest. Vectors only meet queries of their own length. Equal scores go to
    the smaller id; with fewer than k others, all are returned.
    """
    stages = Stages(vectors.sparkSession, "top-k")
    one = vectors.where("vec_id IS NOT NULL AND v IS NOT NULL").groupBy("vec_id").agg(F.min("v").alias("v"))
    one = stages.store(one.withColumns({"size": F.size("v"), "asks": is_query}).where("size > 0"), "vectors")
    counts = one.agg(F.count("*"), F.count(F.when(F.col("asks"), 1))).first()
    shards, blocks = max(1, -(-counts[0] // SHARD_VECTORS)), max(1, -(-counts[1] // BLOCK_QUERIES))
    key = F.xxhash64("vec_id")
    held = one.select("size", "vec_id", "v", F.pmod(key, F.lit(shards)).alias("shard"))
    asked = one.where("asks").select(
        (F.col("size") + 0).alias("size"), F.col("vec_id").alias("query_id"), F.col("v").alias("v"),
        F.pmod(F.shiftright(key, 32), F.lit(blocks)).alias("block"),
    )
    keys = ["size", "shard", "block"]

    def met(queries: DataFrame, shard: DataFrame) -> DataFrame:
        both = queries.groupBy(*keys).cogroup(shard.groupBy(*keys))
        return both.applyInArrow(_search(k), "query_id long, vec_id long, score long")

    # Each block's first shard: what a query finds there is a bar for all other shards.
    nothing = F.lit(float("-inf")).alias("least")
    first = met(
        asked.select("*", F.pmod("block", F.lit(shards)).alias("shard"), nothing),
        held.join(F.broadcast(vectors.sparkSession.range(blocks).select(F.col("id").alias("block"))), F.pmod("block", F.lit(shards)) == F.col("shard")),
    )
    bars = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("bar"))
    bars = stages.store(bars, "bars")

    every = _each(shards).alias("shard")
    queries = asked.join(bars, "query_id", "left").select(
        "size", "query_id", "v", "block", F.coalesce("bar", F.lit(float("-inf"))).alias("least"), every
    )
    found = met(queries, held.select("*", _each(blocks).alias("block")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best partners of every 50th embedding among all others."""
    vectors = table(spark, folder, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("v"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
