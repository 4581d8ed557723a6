"""A Merkle manifest of a document table, with a version of the tree for every changed document.

Each language's documents, by doc_id, are the leaves of a tree of SHA-256
hashes, and the languages' roots the leaves of one tree above them. Trees are cut
into aligned blocks: one task builds the lowest levels over a few thousand
leaves, the next step does so over the tops of these blocks, and so on, so that
no task ever holds a whole tree.

Trees are persistent. A changed leaf makes a new version that copies the nodes
above the leaf and shares all others; it is followed up to its block's top, and
from there along the hashes beside the block.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import Stages, table

BLOCK_LEVELS = 12  # levels of a tree in one block, over 4,096 nodes

Node = tuple[str, "Node | None", "Node | None"]  # hash, left child, right child


# --- persistent trees --------------------------------------------------------


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def parent(left: Node, right: Node | None) -> Node:
    """The node above one or two others."""
    return _hash(left[0] + (right[0] if right else "")), left, right


def build(digests: list[str], levels: int) -> Node:
    """The tree of ``levels`` levels over at most ``2 ** levels`` hashes. The last node of a level may be alone."""
    nodes: list[Node] = [(d, None, None) for d in digests]
    for _ in range(levels):
        nodes = [parent(nodes[i], nodes[i + 1] if i + 1 < len(nodes) else None) for i in range(0, len(nodes), 2)]
    return nodes[0]


def changed(root: Node, levels: int, at: int, digest: str) -> Node:
    """A version of a tree with another leaf at a place. Only the leaf and the nodes above it are new."""
    if not levels:
        return digest, None, None
    _, left, right = root
    if at >> (levels - 1) & 1:
        return parent(left, changed(right, levels - 1, at, digest))
    return parent(changed(left, levels - 1, at, digest), right)


def beside(root: Node, levels: int, at: int) -> list[str]:
    """The hashes beside the way from a leaf up: ``<`` and a left one, ``>`` and a right one, ``-`` for none."""
    way = []
    for level in range(levels - 1, -1, -1):
        _, left, right = root
        if at >> level & 1:
            way.append("<" + left[0])
            root = right
        else:
            way.append(">" + right[0] if right else "-")
            root = left
    return way[::-1]


def follow(digest: str, way: list[str]) -> str:
    """The root that a node and the hashes beside its way up lead to."""
    for step in way:
        digest = _hash(step[1:] + digest if step[0] == "<" else digest + step[1:])
    return digest


# --- blocks of distributed trees ---------------------------------------------


def _numbered(nodes: DataFrame, tree: str, by: list[str], stages: Stages, step: str) -> DataFrame:
    """Adds ``at``, each node's place in its tree, and ``levels``, the height of the tree.

    Ranges of nodes are sorted apart. A count per range and tree then tells where each range starts.
    """
    keys = [F.col(c).asc_nulls_first() for c in [tree, *by]]
    rows = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = stages.store(rows.withColumn("_row", F.monotonically_increasing_id()), step)
    part = F.shiftright("_row", 33).alias("_part")
    sizes = rows.groupBy(tree, part).agg(F.count("*").alias("_size"), F.min("_row").alias("_first"))
    starts = sizes.selectExpr(
        tree, "_part", "_first",
        f"sum(_size) OVER (PARTITION BY {tree} ORDER BY _part) - _size AS _start",
        f"sum(_size) OVER (PARTITION BY {tree}) AS _all",
    )
    levels = F.when(F.col("_all") > 1, F.length(F.bin(F.col("_all") - 1))).otherwise(0)
    return (
        rows.withColumn("_part", part).join(starts, [tree, "_part"])
        .withColumns({"at": F.col("_row") - F.col("_first") + F.col("_start"), "levels": levels.cast("int")})
        .drop("_row", "_part", "_first", "_start", "_all")
    )


def _by_block(nodes: DataFrame, most: int):
    """Nodes by block; ``inside`` is the number of levels above them that lie in the block."""
    blocks = {"block": F.shiftright("at", most), "inside": F.least("levels", F.lit(most))}
    return nodes.withColumns(blocks).groupBy("tree", "block")


def _sorted_block(rows: pa.Table) -> tuple[pa.Table, int, Node]:
    rows = rows.sort_by("at")
    levels = rows["inside"][0].as_py()
    return rows, levels, build(rows["digest"].to_pylist(), levels)


def _top(rows: pa.Table) -> pa.Table:
    rows, levels, root = _sorted_block(rows)
    return pa.table({
        "tree": rows["tree"][:1], "at": rows["block"][:1], "digest": [root[0]],
        "levels": pa.array([rows["levels"][0].as_py() - levels], pa.int32()),
    })


def _way(rows: pa.Table, above: pa.Table) -> pa.Table:
    rows, levels, root = _sorted_block(rows)
    top, way = above["top"][0].as_py(), above["way"][0].as_py()
    first = rows["at"][0].as_py()
    return pa.table({
        "tree": rows["tree"], "at": rows["at"], "top": [top] * len(rows),
        "way": pa.array([beside(root, levels, at - first) + way for at in rows["at"].to_pylist()], pa.list_(pa.string())),
    })


NODE = "tree string, at long, digest string, levels int"
WAY = "tree string, at long, top string, way array<string>"


def ways_up(nodes: DataFrame, most: int, stages: Stages, step: str) -> DataFrame:
    """``top`` of its tree and ``way`` (see ``beside``) to it, for each node (``tree``, ``at``, ``digest``, ``levels``)."""
    floors = [nodes]
    while floors[-1].agg(F.max("levels")).first()[0]:
        floors.append(stages.store(_by_block(floors[-1], most).applyInArrow(_top, NODE), f"{step}-{len(floors)}"))
    above = floors.pop().select("tree", "at", F.col("digest").alias("top"), F.array().cast("array<string>").alias("way"))
    for floor in reversed(floors):
        tops = above.withColumnRenamed("at", "block").groupBy("tree", "block")
        above = _by_block(floor, most).cogroup(tops).applyInArrow(_way, WAY)
    return above


def _versions(rows: pa.Table, above: pa.Table) -> pa.Table:
    """What ``manifest`` returns, for the documents of one block."""
    rows, levels, root = _sorted_block(rows)
    way = above["way"][0].as_py()
    first = rows["at"][0].as_py()
    ways, roots = [], []
    for at, digest, other in zip(*(rows[c].to_pylist() for c in ("at", "digest", "changed")), strict=True):
        ways.append(beside(root, levels, at - first) + way)
        version = changed(root, levels, at - first, digest if other is None else other)
        roots.append(follow(version[0], way))
    return pa.table({
        "doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": [above["subroot"][0].as_py()] * len(rows),
        "root": [above["root"][0].as_py()] * len(rows), "way": pa.array(ways, pa.list_(pa.string())), "folded_root": roots,
    })


def leaf_digest(*parts: Column) -> Column:
    """SHA-256 of a row's values, each as its size in bytes, a colon and itself, or ``-`` for NULL."""
    texts = [p.cast("string") for p in parts]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def manifest(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of documents given as ``doc_id``, ``lang``, ``digest`` and ``changed`` (another digest, or NULL).

    Returns for every row ``doc_id``, ``leaf``, ``subroot`` (its language's
    root), ``root``, ``way`` (the hashes beside its way up to the root, see
    ``beside``) and ``folded_root``: the root of the version of the tree in which
    only this leaf is changed, or of the tree as it is without a change.

    Leaves go by doc_id, NULL first, and rows of one doc_id by digest. NULL is a
    language of its own. A language of one document has its leaf for a root.
    An empty table gives an empty manifest. Other columns are left out.
    """
    stages = Stages(leaves.sparkSession, "manifest")
    # An order that puts NULL first, and a key that joins.
    tree = F.coalesce(F.concat(F.lit("+"), F.col("lang")), F.lit("")).alias("tree")
    rows = _numbered(leaves.select(tree, "doc_id", "digest", "changed"), "tree", ["doc_id", "digest"], stages, "leaves")
    tops = stages.store(_by_block(rows, block_levels).applyInArrow(_top, NODE), "blocks")
    blocks = ways_up(tops, block_levels, stages, "languages")

    roots = blocks.where("at = 0").select(F.lit("").alias("all"), "tree", F.col("top").alias("digest"))
    roots = _numbered(roots, "all", ["tree"], stages, "numbered-roots")
    upper = ways_up(roots.select(F.col("all").alias("tree"), "at", "digest", "levels"), block_levels, stages, "root")
    upper = roots.select(F.col("tree").alias("lang_tree"), "at").join(
        upper.select("at", F.col("top").alias("root"), F.col("way").alias("upper_way")), "at"
    ).drop("at")
    above = blocks.join(upper, F.col("tree") == F.col("lang_tree")).select(
        "tree", F.col("at").alias("block"), F.col("top").alias("subroot"), "root", F.concat("way", "upper_way").alias("way")
    )
    schema = f"doc_id {leaves.schema['doc_id'].dataType.simpleString()}, leaf string, subroot string, root string, way array<string>, folded_root string"
    return _by_block(rows, block_levels).cogroup(above.groupBy("tree", "block")).applyInArrow(_versions, schema)


def tampered(doc_id: Column) -> Column:
    """Whether an audit tampers with a document: about every seventh, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 0, F.lit(False))


def audited_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the manifest, and whether it holds after some documents were tampered with."""
    docs = table(spark, folder, "documents")

    def digest(n_chars: Column) -> Column:
        return leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    leaves = docs.select(
        "doc_id", "lang", digest(F.col("n_chars")).alias("digest"),
        F.when(tampered(F.col("doc_id")), digest(F.col("n_chars") + 1)).alias("changed"),
    )
    beside_it = F.transform("way", lambda step: F.substring(step, 2, 64))
    return manifest(leaves).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(beside_it, ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
