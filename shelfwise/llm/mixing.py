"""Mixing sources to target weights in blocks of equal numbers of words.

Each source's target is turned into a whole number of blocks by Sainte-Lague
apportionment (the next block goes to the highest quotient), and a source's
blocks are shared out over its shards the same way. Within a shard the documents
lie end to end in a seeded order, cut into blocks; full passes take every block,
and a seeded, evenly spread selection fills the rest of the quota.
"""

from __future__ import annotations

import heapq
import math
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import Stages, set_aside, table

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
BLOCK_WORDS = 64
SHARD_WORDS = 1_000_000
MOST_SHARDS = 4096  # of one source; beyond it shards grow instead
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """The number of runs of anything but ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(votes: list[float], seats: int) -> list[int]:
    """Sainte-Lague: seat after seat to the highest ``votes / (2 * seats so far + 1)``, ties to the first."""
    total = sum(votes)
    if total <= 0 or seats <= 0:
        return [0] * len(votes)
    # At this quotient at most `seats` are dealt; the few that are left follow one by one.
    bar = total / (2 * seats - len(votes)) if 2 * seats > len(votes) else math.inf
    got = [max(0, math.floor((v / bar + 1) / 2 - 1e-9)) for v in votes]
    heap = [(-v / (2 * g + 1), i) for i, (v, g) in enumerate(zip(votes, got, strict=True)) if v > 0]
    heapq.heapify(heap)
    for _ in range(seats - sum(got)):
        _, i = heap[0]
        got[i] += 1
        heapq.heapreplace(heap, (-votes[i] / (2 * got[i] + 1), i))
    return got


def targets(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Shares of ``sum(sizes)`` by weight, none above ``most`` times its size; the excess is shared out again."""
    out = [0.0] * len(sizes)
    rest, left = float(sum(sizes)), [i for i, s in enumerate(sizes) if s > 0 and weights[i] > 0]
    while left:
        unit = rest / sum(weights[i] for i in left)
        full = [i for i in left if unit * weights[i] >= most * sizes[i]]
        for i in full or left:
            out[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        rest -= sum(out[i] for i in full)
        left = [i for i in left if i not in set(full)]
    return out


def _shard_quotas(rows: pd.DataFrame) -> pd.DataFrame:
    """Shares one source's blocks out over its shards, at most ``MOST_SHARDS`` rows."""
    rows = rows.sort_values("_shard")
    quota = apportion([float(x) for x in rows["_length"]], int(rows["_blocks"].iloc[0]))
    return rows.assign(_quota=quota)[["_slot", "_shard", "_length", "_quota"]]


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    most_repeats: int = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = 17,
) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target`` and ``taken`` (words) and ``ranges`` to every document.

    Sources, in code point order with NULL last, take ``weights`` in turn and
    share the total size; no target exceeds ``most_repeats`` times its source's
    size. ``taken`` counts a word as often as the mix repeats it. ``ranges``
    says which words these are: from word ``start`` up to, not with, word
    ``end``, each taken ``times`` times; no range crosses the edge of a block. The same
    documents and seed give the same result, however they are partitioned;
    exactly repeated rows are dealt with one by one. A text without words has
    size 0 and nothing taken. Input columns of the added names are replaced, others may have any name.
    """
    added = ("size", "source_size", "target", "taken", "ranges")
    docs, held = set_aside(docs.drop(*added))
    docs = docs.withColumn("size", word_count(F.col("text")))
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    cell = F.pmod(F.shiftright(order, 20), F.lit(MOST_SHARDS)).cast("int")
    cells = docs.groupBy("source", cell.alias("cell")).agg(F.sum("size").alias("length"))
    cells = Stages(docs.sparkSession, "mixing").store(cells, "cells")  # texts are not counted again below

    # One row per source: the table that the weights are written for.
    sources = cells.groupBy("source").agg(F.sum("length").alias("s")).collect()
    sources = sorted(sources, key=lambda r: (r.source is None, (r.source or "").encode()))
    sizes = [r.s for r in sources]
    aims = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most_repeats)
    # A source smaller than a block is one block of its own length.
    small = [0 < size < block_words for size in sizes]
    whole = [0.0 if s else aim for s, aim in zip(small, aims, strict=True)]
    blocks = apportion(whole, round(sum(whole) / block_words))
    blocks = [round(a / n) if s else b for s, a, n, b in zip(small, aims, sizes, blocks, strict=True)]
    plan = docs.sparkSession.createDataFrame(
        [
            (i, r.source, r.s, t, b, min(MOST_SHARDS, 1 << math.ceil(math.log2(max(1.0, r.s / SHARD_WORDS)))))
            for i, (r, t, b) in enumerate(zip(sources, aims, blocks, strict=True))
        ],
        "_slot int, _source string, source_size long, target double, _blocks long, _shards int",
    )
    known = F.col("source").eqNullSafe(F.col("_source"))
    quotas = (
        cells.join(F.broadcast(plan), known)
        .groupBy("_slot", (F.col("cell") % F.col("_shards")).alias("_shard"))
        .agg(F.sum("length").alias("_length"), F.first("_blocks").alias("_blocks"))
        .groupBy("_slot")
        .applyInPandas(_shard_quotas, "_slot int, _shard int, _length long, _quota long")
    )
    n = F.greatest(F.lit(1), F.ceil(F.col("_length") / block_words)).cast("long")
    quotas = quotas.select(
        "_slot", "_shard", n.alias("_n"), F.least(F.col("_quota"), most_repeats * n).alias("_quota"),
        F.pmod(F.xxhash64(F.lit(seed), "_slot", "_shard"), n).alias("_from"),
    ).withColumns({"_passes": F.expr("_quota div _n"), "_extra": F.col("_quota") % F.col("_n")})

    line = Window.partitionBy("_slot", "_shard").orderBy(order, "doc_id", "size")
    dealt = docs.join(F.broadcast(plan), known).withColumn("_shard", cell % F.col("_shards"))
    placed = dealt.withColumn("_end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.join(F.broadcast(quotas), ["_slot", "_shard"])

    def picked_before(block: str) -> str:
        """How many of the blocks before this one the selection takes; ``_extra`` of all ``_n``."""
        return f"(({block}) * _extra + _from) div _n"

    def words_before(at: str) -> str:
        """Words of picked blocks before a place on the shard's line."""
        block = f"(({at}) div {block_words})"
        inside = f"(({at}) % {block_words}) * ({picked_before(block + ' + 1')} - {picked_before(block)})"
        return f"(({picked_before(block)}) * {block_words} + {inside})"

    taken = F.expr(f"_passes * size + {words_before('_end')} - {words_before('_end - size')}")
    times = f"_passes + {picked_before('b + 1')} - {picked_before('b')}"
    ranges = F.expr(f"""
        filter(
            transform(
                sequence((_end - size) div {block_words}, (_end - 1) div {block_words}),
                b -> named_struct(
                    'start', greatest(b * {block_words} - _end + size, 0L),
                    'end', least((b + 1) * {block_words} - _end + size, size),
                    'times', {times}
                )
            ),
            r -> r.end > r.start and r.times > 0
        )""")
    out = placed.withColumns({"taken": taken, "ranges": ranges})
    return out.select(*[c for c in out.columns if not c.startswith("_")]).withColumnsRenamed(held)


def cut_words(text: str, ranges: list[tuple[int, int]]) -> str:
    """The words of some ranges with the white space between them; a line break stands for words left out."""
    words = [m.span() for m in re.finditer(WORD, text)]
    joined: list[list[int]] = []
    for start, end in ranges:
        if joined and joined[-1][1] == start:
            joined[-1][1] = end
        else:
            joined.append([start, end])
    return "\n".join(text[words[start][0] : words[end - 1][1]] for start, end in joined)


def mixed_texts(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself: the words that ``mix`` takes, as texts; ``options`` are those of ``mix``.

    A document has one row for each time that any of its words is taken,
    numbered by ``copy`` from 1. A row's text is the whole document if all its
    words are taken that often, and else the blocks that are. ``size`` counts the
    row's words, so the sizes of a source add up to about its ``target``;
    ``n_chars``, if there, follows the text.
    """

    @F.pandas_udf("string")
    def cut(text: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series(
            [
                None if t is None else cut_words(t, [(r["start"], r["end"]) for r in rs])
                for t, rs in zip(text, ranges, strict=True)
            ],
            dtype=object,
        )

    one, most = F.lit(1).cast("long"), F.array_max(F.transform("ranges", lambda r: r["times"]))
    docs, held = set_aside(docs.drop("copy"))
    rows = mix(docs, **options).where("taken > 0").withColumn("copy", F.explode(F.sequence(one, most)))
    rows = rows.withColumn("ranges", F.filter("ranges", lambda r: r["times"] >= F.col("copy")))
    words = F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    rows = rows.withColumn("_words", words)
    partly = F.col("_words") < F.col("size")  # whole texts need no cutting
    part = cut(F.when(partly, F.col("text")), F.when(partly, F.col("ranges")))
    out = rows.withColumns({"text": F.coalesce(part, F.col("text")), "size": F.col("_words")})
    if "n_chars" in docs.columns:
        known = F.col("n_chars").isNotNull()
        out = out.withColumn("n_chars", F.when(known, F.length("text").cast(docs.schema["n_chars"].dataType)))
    return out.drop("_words", "ranges", "taken").withColumnsRenamed(held)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, its source's size and target, and how many of its words the mix takes."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken")
