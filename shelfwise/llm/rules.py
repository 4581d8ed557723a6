"""Quality rules: counts over a text's words and lines, and a linear model over its n-grams.

The counts reject texts that are too short or repeat themselves. The model is a
logistic regression over hashed words, word pairs and character n-grams, learnt
from labelled documents; its scores are calibrated on documents that it has not
seen, so that a fixed threshold means the same for every model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.packed import packed, runs
from shelfwise.llm.tables import table
from shelfwise.llm.text_arrays import Texts, U, lower_ascii, mix, piece_hashes, texts, window_hashes, word_bounds

LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of a text's words in repeated windows
WINDOW = 8  # words
SYMBOLS = b"#*$%&|<>"

BUCKETS = 1 << 16  # of hashed n-grams, for each kind
CHARACTERS = 4  # bytes of a character n-gram
KINDS = 3  # words, word pairs, character n-grams
KEEP = 0.5  # least calibrated probability of good quality

TRAIN_DOCUMENTS = 2000
FOLDS = 3
STEPS = 60


# --- counts ------------------------------------------------------------------


def _per_text(t: Texts, at: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """How many of the sorted places ``at`` lie in each text, or the sum of their values."""
    total = np.arange(len(at) + 1) if values is None else np.concatenate([[0], np.cumsum(values)])
    cuts = np.searchsorted(at, t.offsets)
    return total[cuts[1:]] - total[cuts[:-1]]


def _again(owner: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, whether its owner has its value twice or more, and whether it has it earlier too."""
    order = np.lexsort((value, owner))  # equal ones stay in their order
    first = runs(mix(owner[order].astype(U)) ^ value[order])
    size = np.diff(np.append(first, len(order)))
    several, later = np.zeros(len(order), bool), np.ones(len(order), bool)
    several[order] = np.repeat(size > 1, size)
    later[order[first]] = False
    return several, later


def counts(t: Texts) -> dict[str, np.ndarray]:
    """``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of each text."""
    start, end, owner = word_bounds(t)
    letters = np.concatenate([[0], np.cumsum((t.data & 0xC0) != 0x80)])  # bytes that start a character
    symbols = np.flatnonzero(np.isin(t.data, np.frombuffer(SYMBOLS, np.uint8)))

    # Lines end at line feeds and at the ends of texts.
    feeds = np.flatnonzero(t.data == 10)
    line_end = np.sort(np.concatenate([feeds, t.offsets[1:]]), kind="stable")
    line_start = np.sort(np.concatenate([feeds + 1, t.offsets[:-1]]), kind="stable")
    words_before = np.searchsorted(start, line_start), np.searchsorted(start, line_end)
    full = words_before[1] > words_before[0]
    line_start, line_end = line_start[full], line_end[full]
    line_owner = np.searchsorted(t.offsets, line_start, side="right") - 1
    _, later = _again(line_owner, piece_hashes(t.data, line_start, line_end))

    window = window_hashes(piece_hashes(t.data, start, end), WINDOW)
    whole = np.flatnonzero(owner[: len(window)] == owner[WINDOW - 1 :][: len(window)])
    several, _ = _again(owner[whole], window[whole])
    edge = np.zeros(len(start) + 1, int)
    edge[whole[several]] += 1
    edge[whole[several] + WINDOW] -= 1
    return {
        "n_words": _per_text(t, start),
        "word_chars": _per_text(t, start, letters[end] - letters[start]),
        "n_symbols": _per_text(t, symbols),
        "n_dup_lines": _per_text(t, line_start, later),
        "n_repeat_words": _per_text(t, start, np.cumsum(edge)[:-1] > 0),
    }


# --- the model ---------------------------------------------------------------


def _buckets(t: Texts) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of n-gram, the bucket of each one and the bounds of each text's."""
    t = Texts(lower_ascii(t.data), t.offsets)
    start, end, _ = word_bounds(t)
    word = piece_hashes(t.data, start, end)
    cuts = np.searchsorted(start, t.offsets)
    # A text's first word has the text's start before it.
    before = np.append(U(0), word[:-1])[: len(word)]
    before[cuts[:-1][cuts[:-1] < len(word)]] = 0
    pair = np.where(word == before, U(0), mix(word + (before << U(1))))  # any word after itself is one feature
    # Character n-grams that would reach into the next text are outside the bounds.
    letters = np.zeros(max(0, len(t.data) - CHARACTERS + 1), np.uint32)
    for i in range(CHARACTERS):
        letters |= t.data[i : i + len(letters)].astype(np.uint32) << np.uint32(8 * i)
    letters = (letters * np.uint32(0x9E3779B1)) >> np.uint32(16)
    low = np.minimum(t.offsets[:-1], len(letters))
    high = np.maximum(t.offsets[1:] - CHARACTERS + 1, low)
    shift = U(64 - 16)
    return [
        ((word >> shift).astype(np.int64), np.stack([cuts[:-1], cuts[1:]])),
        ((pair >> shift).astype(np.int64), np.stack([cuts[:-1], cuts[1:]])),
        (letters, np.stack([low, high])),
    ]


@dataclass
class RuleModel:
    """A weight per kind and bucket. A text's score is the sum, over the kinds, of its n-grams' mean weight."""

    weights: np.ndarray  # KINDS x BUCKETS
    bias: float
    scale: float  # calibration: probability = 1 / (1 + exp(-(scale * score + shift)))
    shift: float

    def raw(self, t: Texts) -> np.ndarray:
        out = np.full(len(t), self.bias)
        for weights, (bucket, (low, high)) in zip(self.weights, _buckets(t), strict=True):
            total = np.concatenate([[0.0], np.cumsum(weights[bucket])])
            out += (total[high] - total[low]) / np.maximum(1, high - low)
        return out

    def probability(self, t: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.raw(t) + self.shift, -50, 50)))


def _features(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, column and value of every feature that isn't 0: the share of a text's n-grams in each bucket."""
    parts = []
    for kind, (bucket, (low, high)) in enumerate(_buckets(t)):
        size = high - low
        text = np.repeat(np.arange(len(t)), size)
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(low, size)
        cell, times = np.unique(text * BUCKETS + bucket[place], return_counts=True)
        text, column = cell // BUCKETS, cell % BUCKETS + kind * BUCKETS
        parts.append((text, column, times / size[text]))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _fit(text: np.ndarray, column: np.ndarray, value: np.ndarray, label: np.ndarray, use: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on the texts in ``use``; each label counts half in all.

    Plain gradient steps, each weight's divided by the root of its squared gradients so far.
    """
    weight = np.where(label == 1, 0.5 / max(1, (use & (label == 1)).sum()), 0.5 / max(1, (use & (label == 0)).sum())) * use
    w, b = np.zeros(KINDS * BUCKETS), 0.0
    seen, seen_b = np.full(len(w), 1e-12), 1e-12
    for _ in range(STEPS):
        z = b + np.bincount(text, value * w[column], minlength=len(label))
        error = weight * (1 / (1 + np.exp(-np.clip(z, -50, 50))) - label)
        slope = np.bincount(column, value * error[text], minlength=len(w))
        seen += slope**2
        seen_b += error.sum() ** 2
        w -= slope / np.sqrt(seen)
        b -= 0.1 * error.sum() / np.sqrt(seen_b)
    return w, b


def _calibrate(score: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Scale and shift of the logistic curve that fits labels best, with labels drawn in a little (Platt)."""
    good, bad = (label == 1).sum(), (label == 0).sum()
    target = np.where(label == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    spread = score.std() or 1.0
    x = np.stack([score / spread, np.ones(len(score))])
    theta = np.array([1.0, 0.0])
    for _ in range(50):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(theta @ x, -50, 50)))
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-6 * np.eye(2), x @ (p - target) + 1e-6 * theta)
        theta -= np.clip(step, -2, 2)
    return float(max(theta[0], 0.0) / spread), float(theta[1])


def fit_rules(text: np.ndarray, column: np.ndarray, value: np.ndarray, label: np.ndarray) -> RuleModel:
    """A model of labels (0 or 1) of texts with the given features. With one label only, every text is like it."""
    if len(np.unique(label)) < 2:
        return RuleModel(np.zeros((KINDS, BUCKETS)), 0.0, 0.0, 50.0 if label.sum() == len(label) else -50.0)
    fold, unseen = np.zeros(len(label), int), np.zeros(len(label))
    for x in (0, 1):
        mine = np.flatnonzero(label == x)
        fold[mine] = np.arange(len(mine)) % FOLDS
    for k in range(FOLDS):
        w, b = _fit(text, column, value, label, fold != k)
        z = b + np.bincount(text, value * w[column], minlength=len(label))
        unseen[fold == k] = z[fold == k]
    w, b = _fit(text, column, value, label, np.ones(len(label), bool))
    return RuleModel(w.reshape(KINDS, BUCKETS), b, *_calibrate(unseen, label))


def _labelled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for t in texts(batch.column("text")).slices():
            text, column, value = _features(t)
            rows = packed(np.append(text, np.arange(len(t))), columns=np.append(column, np.full(len(t), -1)).astype(np.int32),
                          values=np.append(value, np.zeros(len(t))).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").slice(t.first, len(t)), rows["columns"], rows["values"]], ["label", "columns", "values"]
            )


def train_rules(docs: DataFrame, labels: DataFrame, most: int = TRAIN_DOCUMENTS) -> RuleModel:
    """A model of ``labels.quality`` (0 or 1, by ``doc_id``), fitted on at most ``most`` labelled documents.

    They are those with the lowest hashes of their ids. Their n-grams are
    counted on the cluster; only counts by bucket reach the driver, whose size
    the number of buckets bounds, however long the texts. Several labels of one
    document count by majority; NULL ids and labels are left out.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
    known = known.agg((F.avg("quality") >= 0.5).cast("int").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
        .mapInArrow(_labelled_features, "label int, columns binary, values binary").collect()
    )
    rows.sort(key=lambda r: (r.label, bytes(r["columns"]), bytes(r["values"])))  # the same fit however rows arrive
    column = [np.frombuffer(r["columns"], np.int32) for r in rows]
    text = np.repeat(np.arange(len(rows)), [len(c) for c in column])
    column = np.concatenate([np.zeros(0, np.int32), *column])
    value = np.concatenate([np.zeros(0, np.float32), *(np.frombuffer(r["values"], np.float32) for r in rows)])
    real = column >= 0
    return fit_rules(text[real], column[real], value[real].astype(float), np.array([r.label for r in rows], int))


# --- judging -----------------------------------------------------------------

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
JUDGED = f"struct<{', '.join(f'{c}: long' for c in COUNTS)}, base_failed: boolean, quality: double, kept: boolean>"


def judge(text: Column, model: RuleModel, least: float = KEEP) -> Column:
    """A struct of a text's counts, whether they reject it, its ``quality`` by the model, and whether it is ``kept``.

    ``base_failed``: fewer than 20 words, or over 30% of them in windows of
    eight words that the text has twice. NULL and empty texts have no words.
    """

    @F.arrow_udf(JUDGED)
    def judged(column: pa.Array) -> pa.Array:
        names = [*COUNTS, "base_failed", "quality", "kept"]
        kinds = [pa.int64()] * len(COUNTS) + [pa.bool_(), pa.float64(), pa.bool_()]
        parts = [pa.StructArray.from_arrays([pa.array([], k) for k in kinds], names)]
        for t in texts(column).slices():
            found = counts(t)
            words = found["n_words"]
            failed = (words < LEAST_WORDS) | (100 * found["n_repeat_words"] > MOST_REPEATED * words)
            quality = model.probability(t)
            values = [*found.values(), failed, quality, ~failed & (quality >= least)]
            parts.append(pa.StructArray.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names))
        return pa.concat_arrays(parts)

    return judged(text)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts, whether they reject it, and whether it is kept by a model of all labels."""
    docs = table(spark, folder, "documents")
    model = train_rules(docs, table(spark, folder, "labels"))
    found = docs.select("doc_id", judge(F.col("text"), model).alias("found")).select("doc_id", "found.*")
    return found.select("doc_id", *COUNTS, "base_failed", "kept", "quality")
