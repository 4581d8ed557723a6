"""Input columns may have the names that a step uses inside."""

from pyspark.sql import functions as F

from shelfwise.llm import mixing, reputation, similarity_join

CLASHING = ("_source", "_slot", "_shard", "_high", "_words", "_end", "t", "n", "id", "first", "held")


def with_clashes(df):
    return df.withColumns({c: F.lit(f"own {c}") for c in CLASHING})


def kept(rows):
    return rows and all(r[c] == f"own {c}" for r in rows for c in CLASHING)


def test_mixing(spark):
    docs = with_clashes(spark.createDataFrame(
        [(1, "a", "one two three"), (2, "b", "four five"), (3, None, None)], "doc_id long, source string, text string"))
    assert kept(mixing.mix(docs).collect())
    assert kept(mixing.mixed_texts(docs).collect())


def test_reputation(spark):
    pages = with_clashes(spark.createDataFrame([(1, "http://a.com/x"), (2, None)], "page_id long, url string"))
    outcomes = spark.createDataFrame([(1, 1)], "page_id long, good int")
    judged = reputation.judge_urls(pages, outcomes, reputation.RULES).collect()
    assert len(judged) == 2 and kept(judged)


def test_near_duplicates(spark):
    text = "one two three four five six seven"
    rows = [(1, text), (1, text), (1, "another text under the same number"), (2, text), (None, text)]
    one = similarity_join.keep_one_of_each(with_clashes(spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    assert sorted((r.doc_id for r in one), key=str) == [1, None] and kept(one)


def test_a_source_smaller_than_a_block_is_mixed_by_its_own_length(spark):
    # Sources weigh 5, 2 and 1; c could take 2,000 words a weight, but no more than 3 times its 10.
    docs = spark.createDataFrame(
        [(1, "a", "w " * 6000), (2, "b", "w " * 4000), (3, "c", "w " * 10)], "doc_id long, source string, text string")
    rows = {r.source: r for r in mixing.mix(docs).collect()}
    assert rows["c"].target == 30.0 and rows["c"].taken == 30
    assert all(abs(rows[s].taken - rows[s].target) <= 64 for s in "ab")
    alone = mixing.mix(docs.where("source = 'c'")).first()
    assert (alone.target, alone.taken) == (10.0, 10)
