"""Exact near-duplicate join on word n-grams, in the metric space of Jaccard distance.

Two documents link when their shingle sets have a Jaccard similarity of at least
3/4, a distance of at most 1/4. The join works on distinct sets and goes down
from large regions to small ones:

1. Pivots and their regions. Most pairs of texts share nothing, so they all lie
   at distance 1 and plain Voronoi cells could not part them. But linked sets
   always share one of their rarest shingles. For each such shingle, the first
   set that has it is a pivot, and the sets around it form the pivot's region.
   Every linked pair meets in a region.
2. Each set is first joined in one region only, its home. That already connects
   most groups of near copies. A region that was home to all its sets, or whose
   sets are all connected by then, has nothing to add; only the others are joined
   whole, with the sets at their borders copied in.
3. Within a region, a few of its sets serve as pivots again. Each set belongs to
   the cell of its nearest pivot; by the triangle inequality, partners of a cell's
   sets lie in a window of distances around them, so only those are copied in.
   Cells are split again until they are small, and then compared exactly.

How rare a shingle is comes from a table of counts of fixed size. It only orders
the search: a poor estimate costs time, never a link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.packed import packed, runs, unpacked
from shelfwise.llm.tables import Stages, table
from shelfwise.llm.text_arrays import Texts, U, lower_ascii, mix, piece_hashes, run_hashes, texts, word_bounds

SHINGLE = 5
CELL_BITS, SEGMENTS = 20, 64  # of the table of counts
PART_ENTRIES = 2_000_000  # shingles that one task groups
REGION_SHINGLES, REGION_SETS = 2_000_000, 2000  # that one task joins; larger regions are dealt out in blocks
LEAF_SETS, PIVOTS = 128, 8


def shingle_sets(t: Texts, k: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each distinct k-word shingle, by text and hash.

    Words are compared with A-Z in lower case. A text of fewer words has one
    shingle of all of them, one without words none.
    """
    data = lower_ascii(t.data)
    starts, ends, doc = word_bounds(t)
    words = np.bincount(doc, minlength=len(t))
    length = np.minimum(k, words)[doc]
    place = np.arange(len(doc)) - (np.cumsum(words) - words)[doc]
    at = np.flatnonzero(place + length <= words[doc])
    return distinct(doc[at], run_hashes(piece_hashes(data, starts, ends), at, length[at]))


def distinct(owner: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    return owner[new], value[new]


def set_ids(doc: np.ndarray, value: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A number for each text's set, equal for equal sets only (but for a 64-bit chance)."""
    total = np.concatenate([np.zeros(1, U), np.cumsum(mix(value ^ U(0x5851F42D4C957F2D)))])
    ends = np.cumsum(n)
    return mix(total[ends] - total[ends - n] + n.astype(U)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's set size and id; and at the end how often shingles fell into each cell of the table of counts."""
    counts = np.zeros(1 << CELL_BITS, np.uint32)
    schema = ["doc_id", "n", "set", "segment", "counts"]
    for batch in batches:
        for t in texts(batch.column("text")).slices():
            doc, value = shingle_sets(t)
            n = np.bincount(doc, minlength=len(t))
            counts += np.bincount((value >> U(64 - CELL_BITS)).astype(np.int64), minlength=len(counts)).astype(np.uint32)
            none = pa.nulls(len(t))
            ids = batch.column("doc_id").slice(t.first, len(t))
            columns = [ids, pa.array(n), pa.array(set_ids(doc, value, n)), none.cast(pa.int32()), none.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, schema)
    if counts.any():
        none = pa.nulls(SEGMENTS, pa.int64())
        parts = pa.array([x.tobytes() for x in np.split(counts, SEGMENTS)], pa.binary())
        yield pa.RecordBatch.from_arrays([none, none, none, pa.array(range(SEGMENTS), pa.int32()), parts], schema)


def _added_up(rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py(), np.uint32).astype(np.float64) for x in rows["counts"])
    return pa.table({"segment": rows["segment"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def _rare_shingles(levels: np.ndarray, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each text the rarest quarter of its shingles and one more: linked sets have one of them in common."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in texts(batch.column("text")).slices():
                doc, value = shingle_sets(t)
                n = np.bincount(doc, minlength=len(t))
                ids = set_ids(doc, value, n)
                first = np.zeros(len(t), bool)
                first[np.unique(ids, return_index=True)[1]] = True  # copies stand for one set
                mine = first[doc]
                doc, value = doc[mine], value[mine]
                n = np.where(first, n, 0)
                key = (levels[(value >> U(64 - CELL_BITS)).astype(np.int64)] << U(56)) | (value >> U(8))
                order = np.lexsort((key, doc))
                place = np.arange(len(doc)) - (np.cumsum(n) - n)[doc]
                rare = place < (n - (3 * n + 3) // 4 + 1)[doc]
                key, doc, place = key[order][rare], doc[rare], place[rare]
                size = (n[doc].astype(U) << U(32)) | place.astype(U)
                rows = packed((mix(key) % U(parts)).astype(np.int32), keys=key, sets=ids[doc], sizes=size)
                yield pa.RecordBatch.from_arrays(list(rows.values()), ["part", "keys", "sets", "sizes"])

    return emit


def _regions(rows: pa.Table) -> pa.Table:
    """``(pivot, member, n)``: the sets, of n shingles, that share a shingle with the first set that has it.

    Sets are kept apart where their sizes alone rule out a link. So are two
    sets that have too little left, from their first common shingle on.
    """
    key, owner, size = unpacked(rows["keys"], U), unpacked(rows["sets"], np.int64), unpacked(rows["sizes"], U)
    order = np.lexsort((size, key))
    key, owner, n, place = key[order], owner[order], (size[order] >> U(32)).astype(int), (size[order] & U(0xFFFFFFFF)).astype(int)
    group = np.cumsum(np.append(True, (key[1:] != key[:-1]) | (4 * n[:-1] < 3 * n[1:]))[: len(key)])
    order = np.lexsort((owner, group))
    group, owner, n, left = group[order], owner[order], n[order], (n - place)[order]
    new = np.append(True, (group[1:] != group[:-1]) | (owner[1:] != owner[:-1]))[: len(group)]
    group, owner, n, left = group[new], owner[new], n[new], left[new]
    start = runs(group)
    size = np.diff(np.append(start, len(group)))
    pair = start[size == 2]
    size[size == 2] = np.where(7 * np.minimum(left[pair], left[pair + 1]) >= 3 * (n[pair] + n[pair + 1]), 2, 0)
    count = np.diff(np.append(start, len(group)))
    shared = np.repeat(size > 1, count)
    pivot, member, n = np.repeat(owner[start], count)[shared], owner[shared], n[shared]
    order = np.lexsort((member, pivot))
    pivot, member, n = pivot[order], member[order], n[order]
    new = np.append(True, (pivot[1:] != pivot[:-1]) | (member[1:] != member[:-1]))[: len(pivot)]
    return pa.table({"pivot": pivot[new], "member": member[new], "n": n[new]})


def _without_inner(regions: DataFrame) -> DataFrame:
    """Leaves out regions that lie wholly within that of the first pivot which has their own pivot as a member."""
    outer = regions.where("pivot != member").groupBy(F.col("member").alias("pivot")).agg(F.min("pivot").alias("outer"))
    asked = regions.join(outer, "pivot")
    held = regions.select(F.col("pivot").alias("outer"), "member", F.lit(1).alias("held"))
    inner = asked.join(held, ["outer", "member"], "left").groupBy("pivot").agg(F.count("*").alias("n"), F.count("held").alias("m"))
    return regions.join(inner.where("n = m").select("pivot"), "pivot", "left_anti")


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for t in texts(batch.column("text")).slices():
            doc, value = shingle_sets(t)
            n = np.bincount(doc, minlength=len(t))
            ids, ends = set_ids(doc, value, n), np.cumsum(n)
            wanted = batch.column("member").slice(t.first, len(t)).to_numpy(zero_copy_only=False)
            mine = np.flatnonzero(ids == wanted)  # a doc_id may stand on several texts
            packed = [value[ends[i] - n[i] : ends[i]].tobytes() for i in mine]
            cells = batch.column("cells").take(pa.array(mine + t.first))
            yield pa.RecordBatch.from_arrays([pa.array(ids[mine]), pa.array(packed, pa.binary()), cells], ["member", "shingles", "cells"])


class Region:
    """Sets that may be linked, and the exact join among them."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.size = np.array([len(s) for s in sets], np.float64)
        value = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), self.size.astype(int))
        _, column, count = np.unique(value, return_inverse=True, return_counts=True)
        # Shingles of one set alone are in no intersection.
        shared = count[column] > 1
        self.column = (np.cumsum(count > 1) - 1)[column[shared]]
        self.start = np.searchsorted(owner[shared], np.arange(len(sets) + 1))
        self.width = int((count > 1).sum())
        self.root = np.arange(len(sets))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Sizes of the intersections of sets a with sets b."""
        out = np.zeros((len(a), len(b)), np.float32)
        step = max(256, 4_000_000 // (len(a) + len(b)))
        rows = [np.concatenate([self.column[self.start[i] : self.start[i + 1]] for i in x] or [[]]).astype(int) for x in (a, b)]
        owners = [np.repeat(np.arange(len(x)), self.start[x + 1] - self.start[x]) for x in (a, b)]
        for low in range(0, self.width, step):
            dense = []
            for x, columns, owner in zip((a, b), rows, owners, strict=True):
                block = np.zeros((len(x), min(step, self.width - low)), np.float32)
                here = (columns >= low) & (columns < low + step)
                block[owner[here], columns[here] - low] = 1
                dense.append(block)
            out += dense[0] @ dense[1].T
        return out

    def distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        common = self.common(a, b)
        return 1 - common / (self.size[a][:, None] + self.size[b][None, :] - common)

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = i = self.root[self.root[i]]
        return i

    def compare(self, core: np.ndarray, around: np.ndarray) -> None:
        """Links each set of ``core`` with its partners in ``around``, by whole numbers."""
        for a in np.array_split(core, -(-len(core) // 1000)):
            common = self.common(a, around).astype(np.int64)
            union = self.size[a].astype(np.int64)[:, None] + self.size[around].astype(np.int64)[None, :] - common
            for i, j in zip(*np.nonzero(100 * common >= 75 * union), strict=True):
                x, y = self.find(int(a[i])), self.find(int(around[j]))
                self.root[max(x, y)] = min(x, y)

    def join(self, core: np.ndarray, guests: np.ndarray) -> None:
        """Finds all links of ``core`` with itself and ``guests``, through smaller and smaller cells."""
        everyone = np.concatenate([core, guests])
        if len(everyone) <= LEAF_SETS:
            return self.compare(core, everyone)
        pivots = core[:: -(-len(core) // PIVOTS)]
        away = self.distance(everyone, pivots)
        home = away[: len(core)].argmin(axis=1)
        for j in range(len(pivots)):
            mine = home == j
            if not mine.any():
                continue
            near, far = away[: len(core)][mine, j].min(), away[: len(core)][mine, j].max()
            window = (away[:, j] >= near - 0.2501) & (away[:, j] <= far + 0.2501)
            window[: len(core)] &= ~mine
            cell, copied = core[mine], everyone[window]
            # Sets that all lie equally far from each other can't be parted further.
            if len(cell) + len(copied) > 0.8 * len(everyone):
                self.compare(cell, np.concatenate([cell, copied]))
            else:
                self.join(cell, copied)
        return None


def _links(rows: pa.Table) -> pa.Table:
    """The links of one region, as one link from each set to the first of those it is connected with."""
    ids, first = np.unique(rows["member"].to_numpy(), return_index=True)
    region = Region([np.frombuffer(rows["shingles"][int(i)].as_py(), U) for i in first])
    region.join(np.arange(len(ids)), np.zeros(0, int))
    root = np.array([region.find(i) for i in range(len(ids))], int)
    linked = root != np.arange(len(ids))
    return pa.table({"a": ids[linked], "b": ids[root[linked]]})


CELL = ["pivot", "low", "high"]  # a region, and the two of its blocks that are joined


def _blocks() -> Column:
    """Into how many blocks a region is cut, so that a task can join two of them."""
    return F.greatest(F.ceil(F.sum("n") / REGION_SHINGLES), F.ceil(F.count("*") / REGION_SETS)).cast("int").alias("blocks")


def _home_cells(regions: DataFrame) -> DataFrame:
    """Every set in its home; the pivot itself is in each block of its region."""
    others = regions.where("pivot = home AND member != pivot")
    sizes = others.groupBy("pivot").agg(_blocks())
    block = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    around = others.join(sizes, "pivot").select("pivot", block.alias("low"), block.alias("high"), "member")
    pivots = sizes.select("pivot", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("low"))
    return around.union(pivots.select("pivot", "low", F.col("low").alias("high"), F.col("pivot").alias("member")))


def _whole_cells(regions: DataFrame) -> DataFrame:
    """Every set in all of its regions; of a region in several blocks, each pair of blocks is a cell."""
    block = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    dealt = regions.join(regions.groupBy("pivot").agg(_blocks()), "pivot").select(
        "pivot", "member", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )
    return dealt.select("pivot", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "member")


def _unconnected(regions: DataFrame, roots: DataFrame) -> DataFrame:
    """The regions that may hold links between components: not all their sets are connected, nor were joined at home."""
    root = F.coalesce("root", "member")
    known = regions.join(roots, regions["member"] == roots["node"], "left").groupBy("pivot")
    known = known.agg(
        F.min(root).alias("a"), F.max(root).alias("b"), F.max(F.expr("home != pivot AND member != pivot")).alias("guests"), _blocks()
    )
    return regions.join(known.where("a != b AND (guests OR blocks > 1)").select("pivot"), "pivot", "left_semi")


def _joined(docs: DataFrame, classes: DataFrame, cells: DataFrame) -> DataFrame:
    """The links ``(a, b)`` within each cell. The shingles of a set go straight from its text to its cells."""
    places = cells.groupBy("member").agg(F.collect_list(F.struct(*CELL)).alias("cells"))
    places = places.join(classes.select(F.col("set").alias("member"), F.col("doc_id").alias("_id")), "member")
    sets = docs.join(places, F.col("doc_id").eqNullSafe(F.col("_id"))).select("member", "text", "cells")
    kinds = "member long, shingles binary, cells array<struct<pivot: long, low: int, high: int>>"
    sets = sets.mapInArrow(_full_sets, kinds).select("member", "shingles", F.explode("cells").alias("cell"))
    return sets.select("cell.*", "member", "shingles").groupBy(*CELL).applyInArrow(_links, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest doc_id that links lead to, its own
    included. Texts without words (NULL, empty) have no shingles and link with
    nothing. Repeated rows give a row each; an empty table gives none. A NULL
    doc_id is never a component's id unless all its documents lack one.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    stages = Stages(spark, "similarity")
    described = docs.mapInArrow(_describe, "doc_id long, n long, set long, segment int, counts binary")
    described = stages.store(described, "described")
    known = described.where("n IS NOT NULL").select("doc_id", "n", "set")
    classes = known.where("n > 0").groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))

    counts = np.zeros((SEGMENTS, (1 << CELL_BITS) // SEGMENTS))
    sums = described.where("counts IS NOT NULL").select("segment", "counts").groupBy("segment")
    for r in sums.applyInArrow(_added_up, "segment int, counts binary").collect():
        counts[r.segment] = np.frombuffer(r.counts)
    levels = np.minimum(255, 6 * np.log2(1 + counts.ravel())).astype(U)

    total = known.agg(F.sum("n")).first()[0] or 0
    parts = max(1, -(-total // (4 * PART_ENTRIES)))
    rare = docs.mapInArrow(_rare_shingles(levels, parts), "part int, keys binary, sets binary, sizes binary")
    regions = rare.groupBy("part").applyInArrow(_regions, "pivot long, member long, n long").distinct()
    regions = regions.withColumn("home", F.min("pivot").over(Window.partitionBy("member")))
    regions = stages.store(regions, "regions")

    roots = connected_components(_joined(docs, classes, _home_cells(regions)), Stages(spark, "similarity-homes"))
    regions = stages.store(_unconnected(regions, roots), "unconnected-regions")
    regions = stages.store(_without_inner(regions), "outer-regions")
    links = _joined(docs, classes, _whole_cells(regions)).union(roots)
    roots = connected_components(links, stages)

    found = known.join(roots, known["set"] == roots["node"], "left")
    found = found.withColumn("root", F.when(F.col("n") > 0, F.coalesce("root", "set"))).select("doc_id", "n", "root")
    named = found.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return found.join(named, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set and the near-duplicate group it belongs to."""
    return near_duplicates(table(spark, folder, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those that are near duplicates of one with a smaller doc_id.

    Of rows that repeat the kept doc_id, one stays: that with the first text.
    Documents without a doc_id are kept.
    """
    groups = near_duplicates(docs)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    rows = docs.join(kept, "doc_id")
    twice = rows.groupBy("doc_id").agg(F.count("*").alias("n"), F.min(F.xxhash64("text")).alias("t")).where("n > 1")
    # Few ids repeat; only their rows are looked at again.
    once = rows.join(twice, "doc_id", "left_anti")
    first = twice.select(F.col("doc_id").alias("id"), F.col("t").alias("first"))
    again = rows.join(first, (rows["doc_id"] == first["id"]) & (F.xxhash64(rows["text"]) == first["first"]), "left_semi")
    return once.unionByName(again.dropDuplicates(["doc_id"])).unionByName(docs.where("doc_id IS NULL"))
