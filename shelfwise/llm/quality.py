"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What the line and its two neighbours look like speaks
for one or the other, and neighbouring lines tend to agree. Forward-backward
gives each line's probability of being good; a document's quality is their mean,
weighted by the lines' lengths and calibrated against labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import table
from shelfwise.llm.text_arrays import Texts, U, mix, piece_hashes, texts, window_hashes, word_bounds

TRAIN_DOCUMENTS = 6000  # labelled documents that the model is fitted on at most
KEEP_SCORE = 0.7
FEATURES = 11


def line_features(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, length in bytes and text number of every line that isn't empty.

    A text without such a line has one line of no length.
    """
    breaks = np.flatnonzero(t.data == 10)
    starts = np.union1d(t.offsets[:-1], breaks + 1)
    starts = starts[starts < len(t.data)]
    ends = np.append(starts[1:], len(t.data))
    ends = ends - ((ends > starts) & (t.data[np.maximum(ends, 1) - 1] == 10))
    starts, ends = starts[ends > starts], ends[ends > starts]
    doc = np.searchsorted(t.offsets, starts, side="right") - 1
    size = (ends - starts).astype(np.float64)

    kinds = np.zeros(256, np.int64)  # by byte: 1 upper case, 2 digit, 3 symbol, 4 bar
    kinds[65:91], kinds[48:58] = 1, 2
    kinds[[ord(c) for c in "!\"#$%&()*+/:;<=>?@[\\]^_`{}~"]] = 3
    kinds[ord("|")] = 4
    of = kinds[t.data]
    # Upper-case letters beyond ASCII start with byte C3 and end in 80 to 9E.
    of[1:][(t.data[:-1] == 0xC3) & (t.data[1:] >= 0x80) & (t.data[1:] <= 0x9E)] = 1

    def share(what: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(what)])
        return (total[ends] - total[starts]) / size

    w_start, w_end, _ = word_bounds(t)
    word = piece_hashes(t.data, w_start, w_end)
    line = np.searchsorted(starts, w_start, side="right") - 1
    n = np.maximum(1, np.bincount(line, minlength=len(starts)))
    again = np.zeros(len(word), bool)
    again[1:] = (word[1:] == word[:-1]) & (line[1:] == line[:-1])
    repeated = np.bincount(line, again, minlength=len(starts)) / n

    # Runs of three words that the same text has had before.
    runs = window_hashes(word, 3)
    run_doc, run_line = doc[line[: len(runs)]], line[: len(runs)]
    whole = run_doc == doc[line[len(line) - len(runs) :]] if len(runs) else np.zeros(0, bool)
    key = mix(runs ^ (run_doc.astype(U) * U(0x9E3779B97F4A7C15)))
    order = np.argsort(key, kind="stable")
    old = np.zeros(len(runs), bool)
    old[order[1:]] = key[order[1:]] == key[order[:-1]]
    echoed = np.bincount(run_line[whole], old[whole], minlength=len(starts)) / n

    last = t.data[ends - 1] if len(ends) else np.zeros(0, np.uint8)
    upper, symbol = share(of == 1), share(of == 3)
    x = np.column_stack(
        [
            upper, np.minimum(1, upper * 4), share(of == 2), symbol, np.minimum(1, symbol * 20),
            np.minimum(1, share(of == 4) * 30), repeated, echoed, np.minimum(1, echoed * 5),
            np.isin(last, [ord(c) for c in ".!?"]).astype(float), np.minimum(2, np.log1p(size) / 4),
        ]
    ) if len(starts) else np.zeros((0, FEATURES))
    bare = np.setdiff1d(np.arange(len(t)), doc)
    doc = np.concatenate([doc, bare])
    order = np.argsort(doc, kind="stable")
    return (
        np.concatenate([x, np.zeros((len(bare), FEATURES))])[order],
        np.concatenate([size, np.zeros(len(bare))])[order],
        doc[order],
    )


def with_neighbours(x: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """A line's own features, those of the lines before and after it in its text (else 0), and a constant."""
    before, after = np.zeros_like(x), np.zeros_like(x)
    same = (doc[1:] == doc[:-1])[:, None]
    before[1:], after[:-1] = x[:-1] * same, x[1:] * same
    return np.hstack([x, before, after, np.ones((len(x), 1))])


class Chains:
    """The lines of many texts, arranged so that the chains are walked side by side, line by line."""

    def __init__(self, doc: np.ndarray) -> None:
        first = np.flatnonzero(np.append(True, doc[1:] != doc[:-1])) if len(doc) else np.zeros(0, int)
        length = np.diff(np.append(first, len(doc)))
        self.first, order = first, np.argsort(-length, kind="stable")
        self.starts, self.length = first[order], length[order]
        deepest = int(length.max()) if len(length) else 0
        self.alive = np.searchsorted(-self.length, -np.arange(deepest), side="left")  # chains longer than t

    def messages(self, own: np.ndarray, stay: float, back: bool) -> np.ndarray:
        """Log-odds of each line given itself and all lines before it, or with ``back`` after it."""
        out = own.copy()
        step = -1 if back else 1
        base = self.starts + self.length - 1 if back else self.starts
        for t in range(1, len(self.alive)):
            at = base[: self.alive[t]] + step * t
            out[at] += agreement(out[at - step], stay)
        return out


def agreement(x: np.ndarray, stay: float) -> np.ndarray:
    """What a neighbour's log-odds x say about a line, where agreeing is worth ``stay``."""
    return np.logaddexp(x + stay, 0) - np.logaddexp(x, stay)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    stay: float
    scale: float
    shift: float

    def raw(self, x: np.ndarray, size: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Log-odds of the length-weighted mean probability of each text's lines."""
        own = with_neighbours(x, doc) @ self.weights
        chains = Chains(doc)
        odds = chains.messages(own, self.stay, False) + chains.messages(own, self.stay, True) - own
        size = size + 1e-3
        mean = np.add.reduceat(sigmoid(odds) * size, chains.first) / np.add.reduceat(size, chains.first)
        mean = np.clip(mean, 1e-4, 1 - 1e-4)
        return np.log(mean / (1 - mean))

    def score(self, t: Texts) -> np.ndarray:
        return sigmoid(self.scale * self.raw(*line_features(t)) + self.shift) if len(t) else np.zeros(0)


def fit_model(x: np.ndarray, size: np.ndarray, doc: np.ndarray, label: np.ndarray, steps: int = 250) -> QualityModel:
    """Fits the field to texts whose lines all carry the text's label; ``label`` has one value per text.

    Each text counts the same however many lines it has. Without texts of both
    labels every score is the share of label 1, or 0.5 with no text at all.
    """
    if len(label) == 0 or label.min() == label.max():
        share = (label.sum() + 0.5) / (len(label) + 1)
        return QualityModel(np.zeros(3 * FEATURES + 1), 0.0, 0.0, float(np.log(share / (1 - share))))
    full, chains = with_neighbours(x, doc), Chains(doc)
    lines = np.diff(np.append(chains.first, len(doc)))
    y, weight = np.repeat(label, lines).astype(float), np.repeat(1 / lines, lines) / len(lines)
    joined = np.flatnonzero(doc[1:] == doc[:-1])
    theta = np.zeros(full.shape[1] + 1)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for i in range(1, steps + 1):  # Adam
        own, stay = full @ theta[:-1], theta[-1]
        ahead, behind = chains.messages(own, stay, False), chains.messages(own, stay, True)
        p = sigmoid(ahead + behind - own)
        a, b = ahead[joined], behind[joined + 1]
        differ = sigmoid(np.logaddexp(a, b) - stay - np.logaddexp(a + b, 0))
        slope = np.append(full.T @ ((y - p) * weight), (differ * weight[joined]).sum()) - 1e-4 * theta
        slope[-1] -= 0.02 * stay  # labels of whole texts say that lines always agree; don't believe it fully
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += 0.1 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    model = QualityModel(theta[:-1], float(theta[-1]), 1.0, 0.0)
    scale, shift = _calibrated(model.raw(x, size, doc), label.astype(float))
    return QualityModel(model.weights, model.stay, scale, shift)


def _calibrated(odds: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn log-odds into probabilities of the label (Newton's method, lightly held back)."""
    x, beta = np.column_stack([odds, np.ones_like(odds)]), np.array([1.0, 0.0])
    for _ in range(25):
        p = sigmoid(x @ beta)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        beta = beta + np.linalg.solve(curve, x.T @ (label - p) - 0.1 * (beta - [1.0, 0.0]))
    return max(0.0, float(beta[0])), float(beta[1])


def _line_tables(batches):
    for batch in batches:
        for t in texts(batch.column("text")).slices():
            x, size, doc = line_features(t)
            bounds = np.searchsorted(doc, np.arange(len(t) + 1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("label").slice(t.first, len(t)),
                    pa.array([x[a:b].astype(np.float32).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                    pa.array([size[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                ],
                ["label", "x", "size"],
            )


def train_quality(docs: DataFrame, labels: DataFrame, most: int = TRAIN_DOCUMENTS) -> QualityModel:
    """A model of ``labels.quality`` (0 or 1, by ``doc_id``) fitted on at most ``most`` labelled documents.

    They are those with the lowest hashes of their ids. Several labels of one
    document count by majority; NULL ids and labels are left out.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
    known = known.agg((F.avg("quality") >= 0.5).cast("int").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
        .mapInArrow(_line_tables, "label int, x binary, size binary").collect()
    )
    rows.sort(key=lambda r: (r.label, bytes(r.size), bytes(r.x)))  # the same fit however rows arrive
    if not rows:
        return fit_model(np.zeros((0, FEATURES)), np.zeros(0), np.zeros(0, int), np.zeros(0))
    x = np.concatenate([np.frombuffer(r.x, np.float32).reshape(-1, FEATURES) for r in rows]).astype(float)
    sizes = [np.frombuffer(r.size) for r in rows]
    doc = np.repeat(np.arange(len(rows)), [len(s) for s in sizes])
    return fit_model(x, np.concatenate(sizes), doc, np.array([r.label for r in rows]))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability, from 0 to 1, that a text is of good quality; NULL counts as an empty text."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [model.score(t) for t in texts(column).slices()]
        return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for tests: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt from the labels that aren't held out, and whether it is kept."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = train_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = KEEP_SCORE) -> DataFrame:
    """The documents that score at least ``least``, unchanged."""
    model = train_quality(docs, labels)
    return docs.where(quality_score(F.col("text"), model) >= least)
