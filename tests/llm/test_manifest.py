"""The manifest against trees built in plain Python."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row, more=0):
    n = row["n_chars"] if row["n_chars"] is None else row["n_chars"] + more
    values = (row["doc_id"], row["source"], row["lang"], n, row["text"])
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def above(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def expected(rows):
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    members = [sorted((r for r in rows if r["lang"] == x), key=lambda r: r["doc_id"]) for x in langs]
    trees = [above([leaf(r) for r in m]) for m in members]
    top = above([t[-1][0] for t in trees])
    out = {}
    for k, (tree, docs) in enumerate(zip(trees, members)):
        for i, row in enumerate(docs):
            node, siblings = leaf(row, zlib.crc32(str(row["doc_id"]).encode()) % 7 == 0), []
            for levels, at in ((tree, i), (top, k)):
                for nodes in levels[:-1]:
                    other = nodes[at ^ 1] if at ^ 1 < len(nodes) else ""
                    siblings.append(other)
                    node, at = digest(other + node if at % 2 else node + other), at // 2
            out[row["doc_id"]] = (tree[0][i], tree[-1][0], top[-1][0], digest("".join(siblings)), node, node == top[-1][0])
    return out


def documents(count):
    langs = ["en", "en", "en", "en", "de", "é", None]
    rows = [(7 * i + 1, f"text {i} ä" if i % 5 else None, langs[i % 7], "web" if i % 3 else None, i if i % 4 else None)
            for i in range(count)]
    return [dict(zip(("doc_id", "text", "lang", "source", "n_chars"), r)) for r in rows] + [
        {"doc_id": 10**12, "text": "", "lang": "alone", "source": "", "n_chars": 0}
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 41])
def test_registered_query_equals_plain_trees(spark, tmp_path, count):
    rows = documents(count)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in manifest.audited_manifest(spark, str(tmp_path)).collect()}
    assert got == expected(rows)


@pytest.mark.parametrize("block_levels", [1, 2])
def test_blocks_of_any_size_give_the_same_manifest(spark, block_levels):
    rows = documents(60)
    leaves = [(r["doc_id"], r["lang"], leaf(r), None) for r in rows]
    df = spark.createDataFrame(leaves, "doc_id long, lang string, digest string, changed string").withColumn("tree", F.lit(1))
    got = manifest.manifest(df, block_levels).collect()
    want = expected(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.leaf, r.subroot, r.root) == want[r.doc_id][:3]
        assert r.folded_root == r.root == manifest.follow(r.leaf, r.way)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, lang string, digest string, changed string")
    assert manifest.manifest(df).collect() == []


def test_a_version_shares_all_nodes_off_its_path():
    old = manifest.build([digest(str(i)) for i in range(7)], 3)
    new = manifest.changed(old, 3, 5, digest("other"))
    assert new[1] is old[1] and new[2][2] is old[2][2] and new[2][1][1] is old[2][1][1]
    assert new[0] != old[0] and manifest.changed(new, 3, 5, digest("5"))[0] == old[0]
