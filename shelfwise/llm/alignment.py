"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text into tokens. Where a token of each ends at the same
byte, the text is cut; the tokens between two cuts form a group and are linked
with each other. The two lists of tokens of all texts of a batch are merged in
step: one vector of pointers per tokenizer moves on in every text at once.

Before a space that follows a letter or sign, both tokenizers always end a
token. Texts are taken apart there, and a stretch that occurs again is looked up
instead of tokenized and merged again.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.packed import packed, runs, unpacked
from shelfwise.llm.tables import Stages, table
from shelfwise.llm.text_arrays import SLICE_BYTES, Texts, U, mix, piece_hashes, texts

GROUP_BYTES = 8_000_000  # of texts whose pairs are counted together
PART_BYTES = 16_000_000  # of counted pairs for each shuffle partition
MOST_KNOWN = 500_000  # stretches remembered by a task before it starts afresh
SPACE = "▁"  # how sentencepiece writes a space


# --- tokenizers --------------------------------------------------------------


def _byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Tokenizers:
    """A byte-level BPE (``tokenizers``) and a sentencepiece BPE, with the bytes of each of their tokens."""

    def __init__(self, first: str, second: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(first)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        letters, vocabulary = _byte_letters(), self.a.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.b = SentencePieceProcessor(model_proto=second)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)
        ]
        # Texts may be taken apart before spaces only if no piece goes on over one.
        self.apart = not any(SPACE in p.lstrip(SPACE) for p in pieces)

    def encode(self, stretches: list[bytes]) -> tuple[list[list[int]], list[list[int]]]:
        """The tokens of stretches that start with a space, which the second tokenizer adds by itself."""
        words = [s.decode() for s in stretches]
        a = [e.ids for e in self.a.encode_batch(words, add_special_tokens=False)]
        return a, self.b.encode([w[1:] for w in words], num_threads=1)


@cache
def _tokenizers(first: str, second: bytes) -> Tokenizers:
    return Tokenizers(first, second)


# --- merging in step ---------------------------------------------------------


def _flat(rows: list[list[int]], pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens, where each row's start, and where each token ends in its row's text."""
    bounds = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(int)
    token = np.fromiter((x for r in rows for x in r), np.int64, bounds[-1])
    size = np.cumsum(np.fromiter((len(pieces[x]) for x in token.tolist()), np.int64, len(token)))
    before = np.concatenate([[0], size])[bounds[:-1]]
    return token, bounds, size - np.repeat(before, np.diff(bounds))


def merge(a_end: np.ndarray, a_bounds: np.ndarray, b_end: np.ndarray, b_bounds: np.ndarray) -> np.ndarray:
    """The groups of all texts, in order: text, and the bounds of its tokens of either kind.

    ``a_end`` holds the end of every token, ``a_bounds`` where each text's tokens
    start; every text has tokens, and the last ones of both kinds end together.
    """
    text = np.arange(len(a_bounds) - 1)
    i, j = a_bounds[:-1].copy(), b_bounds[:-1].copy()
    from_i, from_j, stop = i.copy(), j.copy(), a_bounds[1:]
    found = [np.zeros((5, 0), int)]
    while len(text):
        a, b = a_end[i], b_end[j]
        i, j = i + (a <= b), j + (b <= a)
        cut = a == b
        found.append(np.stack([text[cut], from_i[cut], i[cut], from_j[cut], j[cut]]))
        from_i, from_j = np.where(cut, i, from_i), np.where(cut, j, from_j)
        live = i < stop
        if not live.all():
            text, i, j, from_i, from_j, stop = (x[live] for x in (text, i, j, from_i, from_j, stop))
    groups = np.concatenate(found, axis=1)
    return groups[:, np.argsort(groups[1], kind="stable")]


def _times(group: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each group's different tokens and how often it has them."""
    key, times = np.unique(group << 32 | token, return_counts=True)
    return key >> 32, key & 0xFFFFFFFF, times


def _summed(owner: np.ndarray, value: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One entry per owner and value, in order, with the sum of ``times``."""
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (value[1:] != value[:-1]))) if len(owner) else order
    return owner[first], value[first], np.add.reduceat(times[order], first) if len(first) else times


def _expand(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of runs that start at ``start`` and are ``size`` long."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


class Known:
    """What became of the stretches that a task has seen: counts, spelled-out groups and linked pairs."""

    def __init__(self, tokenizers: Tokenizers) -> None:
        self.tokenizers = tokenizers
        self.hashes, self.rows = np.zeros(0, U), np.zeros(0, int)  # sorted by hash
        self.counts = np.zeros((5, 0), int)  # tokens of either kind, groups, links, whether bytes were lost
        self.spelled: list[bytes] = []
        self.first = np.zeros(1, int)  # of each row's pairs
        self.pairs, self.times = np.zeros(0, int), np.zeros(0, int)

    def look_up(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The row of each stretch; new ones are tokenized and merged."""
        value = piece_hashes(data, start, end)
        different, at, which = np.unique(value, return_index=True, return_inverse=True)
        new = ~np.isin(different, self.hashes)
        if new.any():
            self._add([data[start[k] : end[k]].tobytes() for k in at[new]], different[new])
        return self.rows[np.searchsorted(self.hashes, different)][which]

    def _add(self, stretches: list[bytes], hashes: np.ndarray) -> None:
        a, b = self.tokenizers.encode(stretches)
        a_bytes, b_bytes = self.tokenizers.a_bytes, self.tokenizers.b_bytes
        lost = np.array([
            b"".join([a_bytes[x] for x in p]) != s or b"".join([b_bytes[x] for x in q]) != s
            for s, p, q in zip(stretches, a, b, strict=True)
        ])
        for k in np.flatnonzero(lost):
            a[k], b[k] = [], []
        good = np.flatnonzero(~lost)
        a_token, a_bounds, a_end = _flat(a, a_bytes)
        b_token, b_bounds, b_end = _flat(b, b_bytes)
        # Stretches without tokens take no part.
        text, a_low, a_high, b_low, b_high = merge(
            a_end, np.append(a_bounds[good], len(a_token)), b_end, np.append(b_bounds[good], len(b_token))
        )
        text = good[text]

        n, group = len(stretches), np.arange(len(text))
        a_group, a_id, a_times = _times(np.repeat(group, a_high - a_low), a_token)
        b_group, b_id, b_times = _times(np.repeat(group, b_high - b_low), b_token)
        low, high = np.searchsorted(b_group, a_group), np.searchsorted(b_group, a_group, side="right")
        other, size = _expand(low, high - low), high - low
        owner, pair, times = _summed(
            text[np.repeat(a_group, size)], np.repeat(a_id, size) << 32 | b_id[other], np.repeat(a_times, size) * b_times[other]
        )

        a_text, b_text = [str(x) for x in a_token.tolist()], [str(x) for x in b_token.tolist()]
        spelled = [
            ",".join(a_text[p:q]) + "|" + ",".join(b_text[r:s])
            for p, q, r, s in zip(*(x.tolist() for x in (a_low, a_high, b_low, b_high)), strict=True)
        ]
        cuts = np.searchsorted(text, np.arange(n + 1))
        self.spelled += [";".join(spelled[p:q]).encode() for p, q in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
        links = np.bincount(text, (a_high - a_low) * (b_high - b_low), minlength=n).astype(int)
        counts = np.stack([np.diff(a_bounds), np.diff(b_bounds), np.diff(cuts), links, lost])
        ends = np.searchsorted(owner, np.arange(n), side="right") + len(self.pairs)
        rows = np.arange(n) + len(self.rows)
        self.first = np.concatenate([self.first, ends])
        self.pairs, self.times = np.concatenate([self.pairs, pair]), np.concatenate([self.times, times])
        self.counts = np.concatenate([self.counts, counts], axis=1)
        hashes, rows = np.concatenate([self.hashes, hashes]), np.concatenate([self.rows, rows])
        order = np.argsort(hashes)
        self.hashes, self.rows = hashes[order], rows[order]


# --- texts -------------------------------------------------------------------


def _spaced(t: Texts) -> Texts:
    """The texts with a space before each; empty ones stay empty."""
    size = np.diff(t.offsets)
    offsets = np.concatenate([[0], np.cumsum(size + (size > 0))])
    data = np.full(offsets[-1], 32, np.uint8)
    inside = np.ones(len(data), bool)
    inside[offsets[:-1][size > 0]] = False
    data[inside] = t.data
    return Texts(data, offsets, t.first)


def _stretches(t: Texts, apart: bool) -> np.ndarray:
    """Where stretches start: at each text, and before each space that follows a character surely not white space."""
    if not apart:
        return t.offsets[:-1][np.diff(t.offsets) > 0]
    d = t.data
    opens = np.zeros(len(d) + 1, bool)
    # ASCII signs and letters, and characters of two bytes (0xC2 leads two kinds of white space).
    opens[1:-1] = (d[1:] == 32) & (d[:-1] > 32) & (d[:-1] < 127)
    opens[2:-1] |= (d[2:] == 32) & (d[1:-1] >= 128) & (d[:-2] >= 0xC3) & (d[:-2] < 0xE0)
    opens[t.offsets[1:] - 1] = False  # a last space would be a stretch without a word
    opens[t.offsets[:-1]] = True
    return np.flatnonzero(opens[:-1])


class Aligned:
    """The counts, groups and linked pairs of some texts."""

    def __init__(self, t: Texts, known: Known, spell: bool) -> None:
        t = _spaced(t)
        start = _stretches(t, known.tokenizers.apart)
        end = np.append(start[1:], len(t.data))
        row, at = [np.zeros(0, int)], 0
        while at < len(start):  # a very long text is looked up in parts
            to = max(at + 1, int(np.searchsorted(end, start[at] + SLICE_BYTES, side="right")))
            low = start[at]
            row.append(known.look_up(t.data[low : end[to - 1]], start[at:to] - low, end[at:to] - low))
            at = to
        row = np.concatenate(row)
        cuts = np.searchsorted(start, t.offsets)
        total = np.concatenate([np.zeros((5, 1), int), np.cumsum(known.counts[:, row], axis=1)], axis=1)
        self.counts = total[:, cuts[1:]] - total[:, cuts[:-1]]
        whole = (self.counts[4] == 0) & (cuts[1:] > cuts[:-1])
        self.counts = np.where(whole, self.counts, 0)[:4]
        self.groups = [
            _groups(known.spelled, row[p:q], spell) if w else "" for p, q, w in zip(cuts[:-1], cuts[1:], whole, strict=True)
        ]
        text = np.repeat(np.arange(len(t)), np.diff(cuts))
        row, text = row[whole[text]], text[whole[text]]
        key, often = np.unique(text * (len(known.rows) + 1) + row, return_counts=True)
        text, row = key // (len(known.rows) + 1), key % (len(known.rows) + 1)
        size = known.first[row + 1] - known.first[row]
        entry = _expand(known.first[row], size)
        self.text, self.pair, self.times = _summed(np.repeat(text, size), known.pairs[entry], known.times[entry] * np.repeat(often, size))


def _groups(spelled: list[bytes], rows: np.ndarray, spell: bool) -> str:
    """A text's groups, or their SHA-256."""
    if spell:
        return b";".join([spelled[r] for r in rows.tolist()]).decode()
    digest = sha256()
    for k in range(0, len(rows), 100_000):
        digest.update((b";" if k else b"") + b";".join([spelled[r] for r in rows[k : k + 100_000].tolist()]))
    return digest.hexdigest()


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _align(first, second, spell: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Aligns texts. Of some megabytes of texts together, the first row has all pairs and how many texts link them."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number = Known(_tokenizers(first.value, second.value)), TaskContext.get().partitionId() << 32
        for batch in batches:
            slices = list(texts(batch.column("text")).slices())
            while slices:
                size, done = 0, []
                low = slices[0].first
                while slices and (size == 0 or size + len(slices[0].data) <= GROUP_BYTES):
                    if len(known.rows) > MOST_KNOWN:
                        known = Known(known.tokenizers)
                    t = slices.pop(0)
                    size += len(t.data) + 1
                    done.append((t.first - low, Aligned(t, known, spell)))
                count = sum(len(x.groups) for _, x in done)
                text = np.concatenate([x.text + offset for offset, x in done])
                pairs, which = np.unique(np.concatenate([x.pair for _, x in done]), return_inverse=True)
                times = np.concatenate([x.times for _, x in done])
                cuts = np.searchsorted(text, np.arange(count + 1))
                columns = {
                    "doc_id": batch.column("doc_id").slice(low, count),
                    "batch": pa.array(np.full(count, number)),
                    **{c: pa.array(np.concatenate([x.counts[k] for _, x in done])) for k, c in enumerate(COUNTS)},
                    "groups": pa.array([g for _, x in done for g in x.groups], pa.string()),
                    "links": _binary(which.astype(np.uint32), cuts), "times": _binary(times.astype(np.uint32), cuts),
                    "pairs": pa.array([pairs.tobytes()] + [None] * (count - 1), pa.binary()),
                    "texts": pa.array([np.bincount(which, minlength=len(pairs)).tobytes()] + [None] * (count - 1), pa.binary()),
                }
                number += 1
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return emit


def _binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.array([values[p:q].tobytes() for p, q in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())


# --- counting pairs over all texts -------------------------------------------


def _deal(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, pairs, count in zip(*(batch.column(c).to_pylist() for c in ("batch", "pairs", "texts")), strict=True):
                pair = np.frombuffer(pairs, np.int64)
                rows = packed((mix(pair.astype(U)) % U(parts)).astype(np.int32), pairs=pair, texts=np.frombuffer(count, np.int64))
                columns = [rows["group"], pa.array(np.full(len(rows["group"]), number)), rows["pairs"], rows["texts"]]
                yield pa.RecordBatch.from_arrays(columns, ["part", "batch", "pairs", "texts"])

    return emit


def _count(rows: pa.Table) -> pa.Table:
    """Answers every batch with its pairs' counts over all texts. ``tops`` has each first token's highest one here."""
    pair, texts_ = unpacked(rows["pairs"], np.int64), unpacked(rows["texts"], np.int64)
    different, which = np.unique(pair, return_inverse=True)
    total = np.bincount(which, texts_, minlength=len(different)).astype(np.int64)
    token = different >> 32
    first = runs(token)
    tops = [{"token": t, "top": n} for t, n in zip(token[first].tolist(), np.maximum.reduceat(total, first).tolist(), strict=True)]
    cuts = np.concatenate([[0], np.cumsum([len(x) // 8 for x in rows["pairs"].to_pylist()])])
    kind = pa.list_(pa.struct([("token", pa.int64()), ("top", pa.int64())]))
    return pa.table({
        "batch": rows["batch"], "pairs": rows["pairs"], "counts": _binary(total[which], cuts),
        "tops": pa.array([tops] + [None] * (len(rows) - 1), kind),
    })


def _score(top: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Adds to each text how many links are their first token's most common ones, and the sum of all links' counts."""

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        pair, count = unpacked(answers["pairs"], np.int64), unpacked(answers["counts"], np.int64)
        order = np.argsort(pair)
        pair, count = pair[order], count[order]
        best = count == top[pair >> 32]
        links, times = rows["links"].to_pylist(), rows["times"].to_pylist()
        n_best, count_sum = [], []
        for link, often in zip(links, times, strict=True):
            link, often = np.frombuffer(link, np.uint32), np.frombuffer(often, np.uint32).astype(np.int64)
            n_best.append(int(often[best[link]].sum()))
            count_sum.append(int((often * count[link]).sum()))
        columns = {c: rows[c] for c in ["doc_id", *COUNTS]}
        return pa.table(columns | {"n_best": n_best, "count_sum": count_sum, "groups": rows["groups"]})

    return score


def align_tokens(docs: DataFrame, first: str, second: str, spell: bool = True) -> DataFrame:
    """How the tokens of two tokenizers go together in the ``text`` of every row of ``docs``.

    ``first`` is the file of a byte-level BPE of the ``tokenizers`` library with
    the usual split into words, ``second`` that of a sentencepiece BPE that puts a
    space before texts; the first gets the same space. Returns for every row:

    * ``doc_id``;
    * ``n_a`` and ``n_b``, its tokens of either kind;
    * ``n_groups`` and ``n_links``: groups between common ends, and pairs of
      tokens in one group;
    * ``n_best``: links whose pair of ids stands in as many documents as any other
      pair with the same first id;
    * ``count_sum``: the sum, over the links, of the documents that link their ids;
    * ``groups``: ids of the groups such as ``5,7|3;9|4``, or without ``spell``
      the SHA-256 of that.

    A text that is NULL or empty, or that a tokenizer doesn't give back byte for
    byte, has no tokens, and ``groups`` is empty. Rows that repeat a doc_id are
    documents of their own.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    stages = Stages(spark, "token-alignment")
    with open(first, encoding="utf-8") as a, open(second, "rb") as b:
        files = spark.sparkContext.broadcast(a.read()), spark.sparkContext.broadcast(b.read())
    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    counted = ", ".join(f"{c} long" for c in COUNTS)
    aligned = stages.store(docs.mapInArrow(
        _align(*files, spell),
        f"{key}, batch long, {counted}, groups string, links binary, times binary, pairs binary, texts binary",
    ), "aligned")

    asked = aligned.where("pairs IS NOT NULL").select("batch", "pairs", "texts")
    size = asked.agg(F.sum(F.octet_length("pairs"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)
    dealt = asked.mapInArrow(_deal(parts), "part int, batch long, pairs binary, texts binary").groupBy("part")
    answers = stages.store(
        dealt.applyInArrow(_count, "batch long, pairs binary, counts binary, tops array<struct<token: long, top: long>>"), "counts"
    )
    # At most one row per token of the first vocabulary.
    tops = answers.where("tops IS NOT NULL").selectExpr("inline(tops)").groupBy("token").agg(F.max("top").alias("top")).toPandas()
    top = np.zeros(int(tops["token"].max()) + 1 if len(tops) else 1, np.int64)
    top[tops["token"].to_numpy(int)] = tops["top"].to_numpy(int)
    return aligned.drop("pairs", "texts").groupBy("batch").cogroup(answers.drop("tops").groupBy("batch")).applyInArrow(
        _score(top), f"{key}, {counted}, n_best long, count_sum long, groups string"
    )


FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens by two public tokenizers, which lie in a folder (``TOKENIZER_DIR`` by default)."""
    home = tokenizers or os.environ["TOKENIZER_DIR"]
    found = align_tokens(table(spark, folder, "documents"), os.path.join(home, FIRST), os.path.join(home, SECOND), spell=False)
    return found.withColumnRenamed("groups", "groups_sha256")
