"""Benchmark decontamination: find word n-grams of test items in training texts.

The n-grams of all items form a hash set that every task probes. A window of m
words always holds a whole block of ``(m + 1) // 2`` words that starts at a
multiple of that length, so a text is scanned once in such blocks, a fifth of
its windows, and only the windows around a matching block are compared with the
items' full n-grams, word for word. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything of ASCII but digits and letters parts words; other characters are letters.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Item n-grams up to this number go to every task; a larger set is joined by shuffle.
BROADCAST_NGRAMS = 2_000_000


def words(text: Column) -> Column:
    """The normalised words of a text: A-Z in lower case, NULL has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), GAP), "")


def _key(w: Column) -> Column:
    """A hash of some words that is the same whatever the case of their letters.

    The capital sigma is replaced first, as its lower case depends on what follows it.
    """
    return F.xxhash64(F.lower(F.replace(F.array_join(w, " "), F.lit("\u03a3"), F.lit("\u03c3"))))


def _blocks(w: Column, length: int, n: int) -> Column:
    """Each whole block of ``length`` words that starts at a multiple of ``length``.

    A struct of its start ``at``, its key ``h``, and the words ``near`` it, from
    word ``since`` on, that any window of n words around the block can hold.
    """
    last = F.size(w) - length
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(length))).otherwise(F.array().cast("array<int>"))

    def block(at: Column) -> Column:
        since = F.greatest(F.lit(0), at - (n - length))
        near = F.slice(w, since + 1, at - since + n)
        return F.struct(at.alias("at"), _key(F.slice(w, at + 1, length)).alias("h"), since.alias("since"), near.alias("near"))

    return F.transform(starts, block)


def item_ngrams(items: DataFrame, n: int) -> DataFrame:
    """``(item_id, ngram, m)``: the distinct n-grams of each item; one of fewer than n words is one n-gram."""
    tokens = items.select(F.col("item_id"), words(F.col("text")).alias("w")).where(F.size("w") > 0)
    tokens = tokens.select("item_id", "w", F.least(F.lit(n), F.size("w")).alias("m"))
    at = F.explode(F.sequence(F.lit(1), F.size("w") - F.col("m") + 1))
    return tokens.select("item_id", "w", "m", at.alias("i")).select(
        "item_id", F.slice("w", F.col("i"), F.col("m")).alias("ngram"), "m"
    ).distinct()


def find_contamination(docs: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """One row per distinct ``(doc_id, text)``: what of the text also stands in a test item.

    Columns: ``doc_id``, ``text_key`` (hash that tells texts of one repeated
    doc_id apart), ``n_words``, ``copies`` (rows that are exactly alike),
    ``hits`` (sorted ``(start, m)`` word spans of all n-gram occurrences),
    ``items`` (sorted distinct ids, as text, of items with an occurring
    n-gram). NULL and empty texts have no words and no hits;
    items without words match nothing; an empty item table leaves every text
    clean. Items with a NULL id are reported under the empty string.
    """
    grams = item_ngrams(items, n)
    # Lengths below n come from short items: at most n values.
    lengths = sorted(r.m for r in grams.select("m").distinct().collect())
    small = grams.count() <= BROADCAST_NGRAMS
    held = F.broadcast if small else (lambda df: df)

    full = grams.groupBy(F.col("ngram").alias("g")).agg(
        F.collect_set(F.coalesce(F.col("item_id").cast("string"), F.lit(""))).alias("ids")
    )
    half = F.floor((F.col("m") + 1) / 2).cast("int")
    parts = (
        grams.select(
            "m",
            F.explode(
                F.transform(
                    F.sequence(F.lit(1), F.size("ngram") - half + 1), lambda i: _key(F.slice("ngram", i, half))
                )
            ).alias("h"),
        )
        .groupBy("h")
        .agg(F.sort_array(F.collect_set("m")).alias("ms"))
    )

    plain = F.array_remove(F.split(F.coalesce("text", F.lit("")), GAP), "")
    tokens = docs.select("doc_id", F.xxhash64("text").alias("text_key"), plain.alias("w"))
    # The first probe of a text matches nothing; its row carries the text's word count.
    first = F.array(
        F.struct(
            F.lit(-1).alias("at"), F.lit(None).cast("bigint").alias("h"),
            F.size("w").alias("since"), F.array().cast("array<string>").alias("near"),
        )
    )
    probes = F.concat(first, *[_blocks(F.col("w"), b, n) for b in sorted({(m + 1) // 2 for m in lengths})])
    scanned = (
        tokens.select("doc_id", "text_key", F.explode(probes).alias("p"))
        .select("doc_id", "text_key", "p.*")
        .join(held(parts), "h", "left")
        .where(F.col("ms").isNotNull() | (F.col("at") < 0))
        .select(
            "doc_id", "text_key", "at", "since", F.coalesce("ms", F.array().cast("array<int>")).alias("ms"),
            F.transform("near", lambda x: F.translate(x, UPPER, LOWER)).alias("near"),
        )
    )

    def around(m: Column) -> Column:
        earliest = F.greatest(F.lit(0), F.col("at") - m + F.floor((m + 1) / 2).cast("int"))
        return F.transform(
            F.sequence(earliest, F.greatest(F.lit(0), F.col("at"))),
            lambda s: F.struct(s.alias("s"), m.alias("m"), F.slice("near", s - F.col("since") + 1, m).alias("g")),
        )

    windows = scanned.select(
        "doc_id", "text_key",
        F.when(F.col("at") < 0, F.col("since")).alias("n"),
        F.explode_outer(F.flatten(F.transform("ms", around))).alias("c"),
    ).select("doc_id", "text_key", "n", "c.*")
    found = windows.join(held(full), "g", "left").where(F.col("ids").isNotNull() | F.col("n").isNotNull())
    return found.groupBy("doc_id", "text_key").agg(
        F.max("n").cast("long").alias("n_words"),
        F.count("n").alias("copies"),
        F.sort_array(F.collect_set(F.when(F.col("ids").isNotNull(), F.struct("s", "m")))).alias("hits"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("items"),
    )


def covered_words(hits: Column) -> Column:
    """How many words a sorted array of ``(s, m)`` spans covers, overlaps counted once."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(
        hits,
        zero,
        lambda acc, x: F.struct(
            F.greatest(acc.end, x.s + x.m).alias("end"),
            (acc.n + F.greatest(F.lit(0), x.s + x.m - F.greatest(acc.end, x.s))).alias("n"),
        ),
        lambda acc: acc.n.cast("long"),
    )


def cut_spans(text: Column, hits: Column) -> Column:
    """The text without the words that ``hits`` covers and the gap after each of them."""
    gaps = F.split(text, WORD)  # one more than words; the first precedes the first word
    plain = F.array_remove(F.split(text, GAP), "")
    kept = F.transform(
        plain,
        lambda w, i: F.when(F.exists(hits, lambda x: (x.s <= i) & (i < x.s + x.m)), F.lit("")).otherwise(
            F.concat(w, F.element_at(gaps, i + 2))
        ),
    )
    return F.concat(F.element_at(gaps, 1), F.array_join(kept, ""))


def decontaminate(docs: DataFrame, items: DataFrame, n: int = 10, cut: bool = False) -> DataFrame:
    """The documents without those that hold an item n-gram; with ``cut``, all of them, less the matching words.

    Keeps the input's columns; ``n_chars``, if there, follows a cut text.
    """
    dirty = find_contamination(docs, items, n).where(F.size("hits") > 0)
    dirty = dirty.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("hits").alias("_hits"))
    same = docs["doc_id"].eqNullSafe(dirty["_id"]) & (F.xxhash64(docs["text"]) == dirty["_key"])
    if not cut:
        return docs.join(dirty, same, "left_anti")
    out = docs.join(dirty, same, "left")
    text = F.when(F.col("_hits").isNull(), F.col("text")).otherwise(cut_spans(F.col("text"), F.col("_hits")))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("_hits").isNull(), F.col("n_chars")).otherwise(F.length(text))
    return out.select(*[changed[c].alias(c) if c in changed else docs[c] for c in docs.columns])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the extent of its overlap with the benchmark's 10-grams.

    ``doc_id``, ``n_words``, ``n_hit`` (words inside matching n-grams),
    ``n_items``, ``items_sha256`` (of the matching item ids, sorted as text and
    joined by commas), ``contaminated``. A repeated row gives a row each time.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(docs, table(spark, folder, "benchmark"), 10)
    return found.select(
        "doc_id",
        "n_words",
        covered_words(F.col("hits")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_copy"),
    ).drop("_copy")
