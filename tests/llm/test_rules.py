"""Quality rules: counts against plain Python, and the model on documents that it has not seen."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import quality, rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    words, lines, repeats = WORD.findall(text or ""), set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeats += line in lines
            lines.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered.update(range(i, i + 8))
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, repeats, len(covered), failed


# Texts made up for the test: empty, blank, repeated lines across and within texts, odd white space, one long text.
TEXTS = [
    None, "", " \n\t ", "one", "\n", "a b\na b\n a b\na b", "a b", "é ü #1 $2\r\nx", "w " * 40,
    " ".join(str(i % 9) for i in range(60)), " ".join(map(str, range(50))), "0 1 2 3 4 5 6 7 " * 2 + " ".join(map(str, range(99))),
    "\n".join(f"line {i % 7} of <b>" for i in range(30)), " ".join(map(str, range(400_000))), "ends with a feed\n", "ends with a feed\n",
]


def test_registered_query_counts_like_plain_python(spark, tmp_path):
    docs = list(enumerate(TEXTS)) + [(None, "no id"), (3, "one")]
    spark.createDataFrame(docs, "doc_id long, text string").withColumn("found", F.lit("x")).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(8, 0), (10, 1), (10, 1), (None, 1), (11, None), (99, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    got = rules.judged_documents(spark, str(tmp_path)).collect()
    assert len(got) == len(docs)
    want = Counter((i, *expected(t)) for i, t in docs)
    assert Counter(tuple(r)[:7] for r in got) == want
    assert not any(r.kept and r.base_failed for r in got)


@pytest.mark.parametrize("labels,kept", [([], True), ([(10, 1)], True), ([(10, 0)], False)])
def test_labels_of_one_kind(spark, labels, kept):
    docs = spark.createDataFrame([(10, TEXTS[10])], "doc_id long, text string")
    model = rules.train_rules(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert docs.select(rules.judge(F.col("text"), model).kept).first()[0] is kept


def test_unseen_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    unseen = quality.held_out(F.col("doc_id"))
    model = rules.train_rules(docs, labels.where(~unseen))
    judged = docs.join(labels.where(unseen), "doc_id").select(F.col("quality").alias("label"), rules.judge(F.col("text"), model).alias("j"))
    rows = [(r.label, r.j.base_failed, r.j.kept, r.j.quality) for r in judged.collect()]
    right = [kept == bool(label) for label, failed, kept, _ in rows if not (label and failed)]
    assert len(right) > 50 and sum(right) / len(right) >= 0.95
    # Calibrated: the mean probability is close to the share of good documents.
    assert abs(sum(q for *_, q in rows) / len(rows) - sum(x for x, *_ in rows) / len(rows)) < 0.1
