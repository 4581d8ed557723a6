"""Fixity audit of archive replicas with Merkle trees.

A web archive is a row of records, each at a byte offset. Every replica's
records are hashed; ranges of offsets hash the records in them, wider ranges
hash the ranges below, up to one root per archive. Two replicas whose roots
agree hold the same bytes. Where they differ, only the differing branches are
followed down, so that a damaged record is found by reading a few hashes per
level instead of comparing every record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import Stages

LEAF_BYTES = 1 << 20  # of an archive under one lowest range
FANOUT = 16  # ranges under a wider range


def record_digest(*parts: Column) -> Column:
    """SHA-256 of a record's parts. NULL differs from empty text, and parts don't run into each other."""
    marked = [F.concat(F.lit("+"), F.length(p).cast("string"), F.lit(":"), p.cast("string")) for p in parts]
    return F.sha2(F.concat(*[F.coalesce(m, F.lit("-")) for m in marked]), 256)


def _node(children: DataFrame, level: int, at: Column, digest: str) -> DataFrame:
    """Ranges ``node`` at a level, each with the hash of what lies in it, in order."""
    inside = F.sort_array(F.collect_list(F.struct(at.alias("at"), F.col(digest).alias("digest"))))
    text = F.array_join(F.transform(inside, lambda x: F.concat_ws(":", x["at"], x["digest"])), ",")
    width = LEAF_BYTES if level == 0 else FANOUT
    return (
        children.groupBy("archive", F.floor(at / width).cast("long").alias("node"))
        .agg(F.sha2(text, 256).alias("digest"))
        .withColumn("level", F.lit(level))
    )


def merkle_tree(records: DataFrame, height: int) -> list[DataFrame]:
    """The levels of the trees over ``records`` (``archive``, ``offset``, ``digest``), lowest ranges first."""
    levels = [_node(records, 0, F.col("offset"), "digest")]
    for level in range(1, height + 1):
        levels.append(_node(levels[-1], level, F.col("node"), "digest"))
    return levels


def _mismatches(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ or that only one side has, with both digests."""
    left = left.select(*keys, F.col("digest").alias("expected"))
    right = right.select(*keys, F.col("digest").alias("found"))
    return left.join(right, keys, "full").where(~F.col("expected").eqNullSafe(F.col("found")))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """The records in which a replica differs from the original.

    Both have ``archive``, ``offset`` (bytes from the archive's start) and
    ``digest`` (see ``record_digest``). Returns ``archive``, ``offset``,
    ``fault`` (``changed``, ``missing`` from the replica or ``added`` to it),
    ``expected`` and ``found`` (digests, sorted and comma-joined where several
    records claim one offset). A NULL archive counts as the one named by the
    empty string, a NULL offset as -1, a NULL digest as an empty one. Empty
    tables are valid: every record of the other side is then at fault.
    """
    stages = Stages(original.sparkSession, "fixity")
    sides = []
    for name, side in (("original", original), ("replica", replica)):
        at = F.coalesce(F.col("offset"), F.lit(-1)).cast("long").alias("offset")
        archive = F.coalesce(F.col("archive").cast("string"), F.lit("")).alias("archive")
        # Hashing reads every byte; what follows reads the stored hashes.
        sides.append(stages.store(side.select(archive, at, F.coalesce("digest", F.lit("")).alias("digest")), name))
    reach = max(side.agg(F.max("offset")).first()[0] or 0 for side in sides)
    height = 0
    while LEAF_BYTES * FANOUT**height <= reach:
        height += 1
    trees = [
        stages.store(levels[0], f"{name}-level-0")
        for name, levels in ((n, merkle_tree(s, 0)) for n, s in zip(("original", "replica"), sides, strict=True))
    ]
    levels = [tuple(trees)]
    for level in range(1, height + 1):
        levels.append(tuple(_node(side, level, F.col("node"), "digest") for side in levels[-1]))

    bad = _mismatches(*levels[-1], ["archive", "node"]).select("archive", "node")
    for lower in reversed(levels[:-1]):
        above = bad.withColumnRenamed("node", "above")
        # Only the children of mismatching ranges are compared.
        children = [
            side.withColumn("above", F.floor(F.col("node") / FANOUT).cast("long")).join(above, ["archive", "above"], "left_semi")
            for side in lower
        ]
        bad = _mismatches(*children, ["archive", "node"]).select("archive", "node")

    held = []
    for side in sides:
        inside = side.withColumn("node", F.floor(F.col("offset") / LEAF_BYTES).cast("long"))
        inside = inside.join(bad, ["archive", "node"], "left_semi")
        held.append(inside.groupBy("archive", "offset").agg(F.array_join(F.sort_array(F.collect_list("digest")), ",").alias("digest")))
    fault = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "added").otherwise("changed")
    return _mismatches(*held, ["archive", "offset"]).select("archive", "offset", fault.alias("fault"), "expected", "found")
