"""Text operators against brute-force versions on small texts.

All texts, keys and passwords in this file are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import (
    decontamination,
    fixity,
    mixing,
    nearest,
    quality,
    repeated_bytes,
    repeated_passages,
    reputation,
    secrets,
    similarity_join,
)
from shelfwise.llm.components import connected_components
from shelfwise.llm.tables import Stages

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, taken string, n string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, long and short texts, empty and missing ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéßx", k=rng.randint(2, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared, base = text(70), text(300)
    out: list[tuple[int | None, str | None]] = [(i, text(rng.randint(1, 150))) for i in range(30)]
    out += [(100 + i, text(40) + "\n" + shared + " " + text(30)) for i in range(6)]
    out += [(200, base), (201, base), (202, base.upper()), (205, base.replace("a", "A", 3))]
    for i in range(6):
        words = base.split()
        words[17 * i + 3] = f"changed{i}"
        out.append((210 + i, " ".join(words)))
    out += [(300, None), (301, ""), (302, " \t\n"), (303, "one two"), (304, "One two"), (305, "be " * 500)]
    out += [(306, text(9000)), (307, base), (307, base), (None, shared), (None, None)]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, None, len(t or ""), "x", "y", None) for i, t in made_up_texts()]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_passages_are_removed_from_all_places_but_the_first(docs):
    first: dict[tuple, tuple] = {}
    texts = [(i is None, i or 0, WORDS.findall(t or "")) for i, t in made_up_texts()]
    for a, i, w in sorted(texts, key=lambda x: x[:2]):
        for k in range(len(w) - 19):
            first[tuple(w[k : k + 20])] = min(first.get(tuple(w[k : k + 20]), (True, 1 << 62, 0)), (a, i, k))
    expected = []
    for a, i, w in texts:
        gone = {j for k in range(len(w) - 19) if first[tuple(w[k : k + 20])] < (a, i, k) for j in range(k, k + 20)}
        expected.append((None if a else i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    assert rows_of(repeated_passages.remove_repeats(docs)) == sorted(expected, key=str)


def without_repeated_strings(texts: list[tuple[int | None, bytes]]) -> list[tuple]:
    count = Counter(t[k : k + 400] for _, t in texts for k in range(len(t) - 399))
    expected = []
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - 399):
            if count[t[k : k + 400]] > 1:
                gone[k : k + 400] = b"\x01" * 400
        spans = len(re.findall(b"\x01+", gone))
        expected.append((i, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    return sorted(expected, key=str)


def test_byte_strings_that_repeat_go_everywhere(docs):
    got = [(*r[:4], bytes(r[4])) for r in rows_of(repeated_bytes.remove_repeated_bytes(docs))]
    assert sorted(got, key=str) == without_repeated_strings([(i, (t or "").encode()) for i, t in made_up_texts()])


def test_a_standard_text_in_many_documents_is_dealt_out_by_what_surrounds_it(spark):
    # Random letters, made up for the test, around a text that all have in common.
    draw = np.random.default_rng(7)
    common, texts = draw.integers(97, 123, 340), []
    for i in range(4000):
        edges = draw.integers(97, 123, 120)
        if i % 40 == 1:  # shares some strings with the one before
            edges[5:90] = before[5:90]
        texts.append((i, np.concatenate([edges[:60], common, edges[60:]]).astype(np.uint8).tobytes()))
        before = edges
    t = repeated_bytes.texts(__import__("pyarrow").array([t.decode() for _, t in texts]))
    s = repeated_bytes.Stretches(t)
    assert np.unique(s.key, return_counts=True)[1].max() > repeated_bytes.FREQUENT
    assert np.unique(repeated_bytes.cut(t.data, s.start, s.end, s.anchor)[3], return_counts=True)[1].max() < 20

    docs = spark.createDataFrame([(i, t.decode()) for i, t in texts], "doc_id long, text string")
    got = [(*r[:4], bytes(r[4])) for r in rows_of(repeated_bytes.remove_repeated_bytes(docs))]
    assert sorted(got, key=str) == without_repeated_strings(texts)


def test_suffix_arrays_sort_every_suffix():
    rng = np.random.default_rng(3)
    for n in [1, 2, 3, *rng.integers(1, 80, 200)]:
        text = rng.integers(0, rng.integers(1, 6), n).astype(np.int16)
        assert repeated_bytes.suffix_array(text, 2 * n + 2).tolist() == sorted(range(n), key=lambda k: text[k:].tolist())


def test_near_duplicates_link_at_three_quarters(docs):
    upper = {i: i + 32 for i in range(65, 91)}
    texts = [(i, WORDS.findall((t or "").translate(upper))) for i, t in made_up_texts()]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for _, w in texts]
    root = list(range(len(sets)))

    def find(x: int) -> int:
        return x if root[x] == x else find(root[x])

    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    least: dict[int, int | None] = defaultdict(lambda: None)
    for k, (i, _) in enumerate(texts):
        known = [x for x in (least[find(k)], i) if x is not None]
        least[find(k)] = min(known) if known else None
    expected = [(i, len(s), least[find(k)]) for k, ((i, _), s) in enumerate(zip(texts, sets, strict=True))]
    assert rows_of(similarity_join.near_duplicates(docs)) == sorted(expected, key=str)


def test_one_document_of_each_group_stays(docs):
    kept = similarity_join.keep_one_of_each(docs)
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert kept.columns == docs.columns
    assert 200 in ids and not {201, 205, 210, 304, 307} & set(ids)
    assert {300, 301, 302, 303, 305, 306} <= set(ids) and len([i for i in ids if i is not None]) == len(set(ids) - {None})


def test_large_regions_are_split_and_joined_exactly():
    rng = np.random.default_rng(7)
    centres = [rng.integers(0, 5000, 60) for _ in range(12)]
    sets = [np.unique(np.append(rng.permutation(centres[i % 12])[: rng.integers(45, 60)], rng.integers(0, 9000, 6))) for i in range(600)]
    region = similarity_join.Region([s.astype(np.uint64) for s in sets])
    region.join(np.arange(600), np.zeros(0, int))
    plain = similarity_join.Region([s.astype(np.uint64) for s in sets])
    plain.compare(np.arange(600), np.arange(600))
    assert [region.find(i) for i in range(600)] == [plain.find(i) for i in range(600)]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = dict(connected_components(df, Stages(spark, "test")).collect())
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}}


ITEMS = [(1, "a b c d e f g h i j k l"), (2, "J K L, m n o p q r s t!"), (3, "two words"), (4, None), (5, "")]


def test_benchmark_passages_are_found_and_cut(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    texts = [
        (1, "x y A-b c d. e f g h i j k l z"), (2, "a b c d e f g h i"), (3, None), (4, ""), (5, "Just TWO  words here"),
        (6, "w w w w j k l m n o p q r s t u"), (6, "w w w w j k l m n o p q r s t u"),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_contamination(docs, items).collect()}
    assert [tuple(h) for h in found[1].hits] == [(2, 10), (3, 10), (4, 10)] and found[1]["items"] == ["1"]
    assert found[2].hits == [] and found[3].n_words == 0 and found[4].hits == []
    assert [tuple(h) for h in found[5].hits] == [(1, 2)] and found[6].copies == 2 and found[6].n_words == 16
    assert rows_of(decontamination.decontaminate(docs, items)) == [(2, "a b c d e f g h i"), (3, None), (4, "")]
    cut = dict(decontamination.decontaminate(docs, items, cut=True).collect())
    assert cut[1] == "x y z" and cut[5] == "Just here" and cut[6] == "w w w w u" and cut[3] is None
    assert decontamination.decontaminate(docs, items.limit(0)).count() == 7


def test_sainte_lague_gives_the_highest_quotients():
    rng = random.Random(2)
    for _ in range(200):
        votes = [float(rng.choice([0, rng.randint(1, 9), rng.randint(1, 9999)])) for _ in range(rng.randint(1, 8))]
        seats, got = rng.randint(0, 60), [0] * len(votes)
        for _ in range(seats if any(votes) else 0):
            got[max(range(len(votes)), key=lambda i: (votes[i] / (2 * got[i] + 1), -i))] += 1
        assert sum(mixing.apportion(votes, seats)) == sum(got)
        quotients = lambda g: sorted(v / (2 * k + 1) for v, n in zip(votes, g, strict=True) for k in range(n))
        assert quotients(mixing.apportion(votes, seats)) == pytest.approx(quotients(got))


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 3000), rng.choice(["a", "b", "ü", None])) for i in range(400)] + [(1, None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("taken", F.lit("old"))
    mixed = mixing.mix(docs.repartition(7)).toPandas()
    assert (mixed.taken <= 3 * mixed["size"]).all() and len(mixed) == 401
    by = mixed.groupby(mixed.source.fillna("-")).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert by.target.sum() == pytest.approx(by["size"].sum()) and (by.target <= 3 * by["size"] + 1e-6).all()
    assert ((by.taken - by.target).abs() < 0.01 * by.target + 200).all()
    again = mixing.mix(docs.repartition(3)).toPandas()
    key = ["doc_id", "size", "taken"]
    assert mixed[key].sort_values(key).values.tolist() == again[key].sort_values(key).values.tolist()
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mixed_texts_hold_the_words_that_are_taken(spark):
    rng = random.Random(8)
    sources = rng.choices(["a", "b", "c"], weights=[1, 3, 6], k=300)
    texts = {i: " ".join(f"{i}-{w}" for w in range(rng.randint(0, 500))) for i in range(300)}
    rows = [(i, texts[i], s, len(texts[i])) for i, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    mixed, out = mixing.mix(docs).toPandas(), mixing.mixed_texts(docs).toPandas()
    words = Counter(w for t in out.text for w in t.split())
    expected = Counter()
    for doc, ranges in zip(mixed.doc_id, mixed.ranges, strict=True):
        for r in ranges:
            expected.update({f"{doc}-{w}": r["times"] for w in range(r["start"], r["end"])})
    assert words == expected and sum(words.values()) == mixed.taken.sum()
    assert (out["size"] == out.text.map(lambda t: len(t.split()))).all() and (out.n_chars == out.text.map(len)).all()
    by = out.groupby("source").agg(size=("size", "sum"), target=("target", "first"))
    assert len(by) == 3 and ((by["size"] - by.target).abs() < 0.01 * by.target + 200).all()
    assert not out.duplicated(["doc_id", "copy"]).any() and out["copy"].max() > 1


def test_pipeline_ends_with_the_words_of_the_mix(spark):
    import corpus_pipeline

    rows = [(i, "w " * 300, "abc"[i % 3]) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = corpus_pipeline.STAGES[-1][1](spark, docs, "").toPandas()
    words = out.text.map(lambda t: len(t.split())).groupby(out.source).sum()
    assert [words[s] / words.sum() for s in "abc"] == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=0.01)


def test_secrets_are_found_and_masked(spark):
    key, mixed = "AKIA" + "Q7" * 8, "x9Kd83JqLmZ0vTb27RpWn5Yc"
    text = f"é password = 'hunter2hunter2' {key} {'0a' * 16} {mixed} a-long-name-in-plain-words-2024 token: short"
    found = secrets.find_secrets(text)
    assert [k for k, *_ in found] == ["assign", "access", "hex", "entropy"]
    assert [text[a:b] for _, a, b in found][1:] == [key, "0a" * 16, mixed]
    assert secrets.find_secrets(None) == secrets.find_secrets("") == secrets.find_secrets("EXAMPLE" + mixed) == []
    docs = spark.createDataFrame([(1, text, 9), (2, None, None), (3, "", 0)], "doc_id long, text string, n_chars long")
    clean = {r.doc_id: r for r in secrets.redact(docs).collect()}
    assert clean[1].text.count("[secret]") == 4 and mixed not in clean[1].text and clean[1].n_chars == len(clean[1].text)
    assert clean[2].text is None and clean[3].text == ""


def test_random_strings_beside_other_findings_are_found():
    mixed, run, key = "x9Kd83JqLmZ0vTb27RpWn5Yc", "0a" * 16, "AKIA" + "Q7" * 8
    found = lambda text: [text[a:b] for _, a, b in secrets.find_secrets(text)]
    assert found(f"/dl/{run}/{mixed}") == [run, mixed]
    for joint in "=/+_":
        assert found(key + joint + mixed) == [key, mixed]
        assert found(mixed + joint + key) == [mixed, key]
    # Placeholders stand for what they are joined to, not for the keys elsewhere in the string.
    for text in (f"/sample/{mixed}", f"{mixed}/xxxx/files", f"/docs/example_files/{mixed}", "example" + "a" * 60 + mixed):
        assert any(mixed in f for f in found(text)), text
    assert found("/files/sample" + mixed) == found(f"{mixed}EXAMPLE") == []
    assert found(f"/{run}/long-names-of-files/in-plain-words") == [run]


def test_quality_learns_noise_from_labels(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("etaoinshr", k=rng.randint(2, 8)))
    line = lambda good: " ".join(word() if good else word().upper() + "!!" for _ in range(12)) + "."
    rows = [(i, "\n".join(line(i % 3 > 0) for _ in range(rng.randint(1, 9)))) for i in range(240)]
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (902, "\n\n")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)] + [(5, None), (None, 1)], "doc_id long, quality int")
    model = quality.train_quality(docs, labels)
    score = dict(docs.select("doc_id", quality.quality_score(F.col("text"), model)).collect())
    assert all((score[i] >= 0.7) == (i % 3 > 0) for i in range(120, 240))
    assert score[900] == score[901] and 0 <= score[902] <= 1
    assert quality.train_quality(docs, labels.limit(0)).score(repeated_bytes.texts(__import__("pyarrow").array(["x"])))[0] == 0.5


def test_reputation_follows_evidence_and_rules(spark):
    urls = [f"http://{h}/p{i}" for h in ("good.a.com", "bad.b.com") for i in range(60)]
    urls += ["http://new.b.com/", "HTTP://X.net/a", "http://www.example.net/en/x?y", None, "nothing", "http://net?x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("verdict", F.lit(1))
    outcomes = spark.createDataFrame([(i, int(i < 60)) for i in range(120)] + [(0, None)], "page_id long, good int")
    got = {r.page_id: r for r in reputation.judge_urls(pages, outcomes, reputation.RULES).collect()}
    assert got[0].verdict == "allow" and got[60].verdict == "block" and got[0].good_share > 0.9 > 0.1 > got[60].good_share
    assert got[60].good_share < got[120].good_share < got[0].good_share
    assert (got[121].host, got[121].rule, got[121].verdict) == ("x.net", "net/", "block")
    assert (got[122].rule, got[122].verdict) == ("example.net/en/", "allow")
    assert got[123].host == got[124].path == "" and got[125].rule is None
    assert reputation.judge_urls(pages.limit(0), outcomes.limit(0), []).count() == 0


def test_fixity_audit_names_the_damaged_records(spark):
    rows = [(str(a), o * 5000, hashlib.sha256(f"{a}-{o}".encode()).hexdigest()) for a in range(3) for o in range(2000)]
    damaged = [r for r in rows if r[:2] != ("1", 35000)]
    damaged = [(a, o, "x" if (a, o) == ("2", 9_995_000) else d) for a, o, d in damaged] + [("9", 0, "new"), (None, None, None)]
    schema = "archive string, offset long, digest string"
    original, replica = spark.createDataFrame(rows, schema), spark.createDataFrame(damaged, schema)
    faults = {(r.archive, r.offset, r.fault) for r in fixity.audit(original, replica).collect()}
    assert faults == {("1", 35000, "missing"), ("2", 9_995_000, "changed"), ("9", 0, "added"), ("", -1, "added")}
    assert fixity.audit(original, original).count() == 0 and fixity.audit(original.limit(0), original).count() == 6000


def test_top_k_is_exact(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_VECTORS", 150)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 7)
    monkeypatch.setattr(nearest, "LEAF_VECTORS", 16)
    rng = np.random.default_rng(0)
    vectors = {i: rng.integers(-3, 4, 6).astype(float) for i in range(500)}
    rows = [(i, [float(x) / 256 for x in v]) for i, v in vectors.items()]
    rows += [(3, rows[3][1]), (600, None), (601, [0.1, None, 0.0, 0.0, 0.0, 0.0]), (602, [float("nan")] * 6), (None, [1.0] * 6), (603, [])]
    df = spark.createDataFrame(rows, "vec_id long, e array<double>").select("vec_id", nearest.whole_numbers(F.col("e")).alias("v"))
    expected = []
    for q in range(0, 500, 10):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:5]
        expected += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(tuple(r) for r in nearest.top_k(df, F.col("vec_id") % 10 == 0).collect()) == expected
    assert nearest.top_k(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize(
    "operator", [repeated_passages.remove_repeats, repeated_bytes.remove_repeated_bytes, similarity_join.near_duplicates]
)
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.limit(0)).count() == 0
