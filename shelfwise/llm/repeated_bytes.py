"""Removal of byte strings that occur more than once, found with suffix arrays.

A suffix array puts equal strings side by side, but one over a whole corpus fits
no machine. So the corpus is dealt out by content: of all short strings within
every 400 bytes, the one with the least hash is their anchor. Equal strings have
equal anchors, so only the stretches around anchors that occur twice are sent
on, and all stretches of one anchor to the same shard. Each shard builds its
suffix array by induced sorting and reads off the common prefixes of neighbours.

A standard sentence can be the anchor of many different stretches, more with
every document. Strings that are equal hold their anchor at the same place, so
the stretches of such an anchor are cut by that place and dealt out by nearly
all of what their strings hold, which few of them share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.packed import entries_per_row, owners, packed, packed_by_owner, runs, unpacked
from shelfwise.llm.repeated_passages import record_batch, text_ids, with_entries
from shelfwise.llm.tables import Stages, table
from shelfwise.llm.text_arrays import WORD_BASES, Texts, U, mix, piece_hashes, powers, texts

LENGTH = 400
ANCHOR = 64
SHARD_BYTES = 1_000_000  # in one suffix array
FREQUENT = SHARD_BYTES // LENGTH  # different stretches of one anchor, from which on they are cut
CUT = 49  # places of the anchor that go together then
PART_BYTES = 8_000_000  # of the corpus for each shuffle partition


# --- suffix arrays -----------------------------------------------------------


def _spread(preds: np.ndarray, text: np.ndarray, at: np.ndarray, array: np.ndarray, down: bool) -> None:
    """Puts suffixes, in their order, at the front (or with ``down`` the back) of what is free of their buckets."""
    first = text[preds]
    order = np.argsort(first, kind="stable")
    preds, first = preds[order], first[order]
    start = runs(first)
    size = np.diff(np.append(start, len(first)))
    rank = np.arange(len(first)) - np.repeat(start, size)
    array[at[first] - 1 - rank if down else at[first] + rank] = preds
    at[first[start]] += -size if down else size


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in order.

    ``smaller`` marks suffixes that are smaller than the next one. Bucket by
    bucket, each suffix puts the one before it in place: the larger ones from
    the front, then the smaller ones from the back.
    """
    array = np.full(len(text), -1, np.int32)
    ends = bounds[1:].copy()
    _spread(seeds[::-1], text, ends, array, True)
    seeded, heads = ends, bounds[:-1].copy()
    last = np.array([len(text) - 1], np.int32)
    if not smaller[-1]:
        _spread(last, text, heads, array, False)
    for c in range(len(heads)):
        done = bounds[c]
        while done < heads[c]:  # suffixes of one repeated letter follow in waves
            now, done = array[done : heads[c]], heads[c]
            before = now[now > 0] - 1
            _spread(before[~smaller[before]], text, heads, array, False)
        now = array[seeded[c] : bounds[c + 1]]
        before = now[now > 0] - 1
        _spread(before[~smaller[before]], text, heads, array, False)
    tails = bounds[1:].copy()
    for c in range(len(heads) - 1, -1, -1):
        done = bounds[c + 1]
        while done > tails[c]:
            now, done = array[tails[c] : done][::-1], tails[c]
            before = now[now > 0] - 1
            _spread(before[smaller[before]], text, tails, array, True)
        now = array[bounds[c] : heads[c]][::-1]
        before = now[now > 0] - 1
        _spread(before[smaller[before]], text, tails, array, True)
    return array


def _ranks(names: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the runs of ``length`` names that start at each name, from those of half the length."""
    if length == 1:
        return names
    half = _ranks(names, length // 2)
    if half.max(initial=0) + 1 == len(half):  # all differ already
        return half
    after = np.zeros(len(half), np.int64)
    after[: len(half) - length // 2] = half[length // 2 :] + 1
    return np.unique(half.astype(np.int64) * (len(half) + 1) + after, return_inverse=True)[1]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``text`` (small whole numbers) in the order of their first ``depth`` symbols at least."""
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    # A suffix is smaller than the next one if the next different symbol is larger; the last one is larger.
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    rises = np.append(text[change[:-1] + 1] > text[change[:-1]], False)
    smaller = np.repeat(rises, np.diff(np.append(-1, change)))
    left = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    bounds = np.concatenate([[0], np.cumsum(np.bincount(text))])
    if len(left):
        # Inducing from unsorted leftmost-smaller suffixes sorts the substrings between them.
        rough = _induce(text, smaller, left, bounds)
        place = np.full(n, -1)
        place[left] = np.arange(len(left))
        order = place[rough]
        order = order[order >= 0]
        stop = np.minimum(np.append(left[1:], n - 1) + 1, n)
        value = piece_hashes(text, left, stop)[order]
        names = np.zeros(len(left), np.int64)
        names[order] = np.cumsum(np.append(False, value[1:] != value[:-1]))
        length = 1
        while 2 * length < depth and length < len(left):  # a substring takes two symbols at least
            length *= 2
        left = left[np.argsort(_ranks(names, length), kind="stable")]
    return _induce(text, smaller, left, bounds)


def common_prefixes(text: np.ndarray, array: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place of the text, the suffix before its own in the array, and how many symbols both start with.

    ``array`` may leave out suffixes, whose places then have -1 and 0. No more
    than ``rest`` symbols count for a place. The lengths come in the order of the
    text: where a suffix and the one before it both move on by one symbol, one
    symbol less is common, so only the other places are measured, by halving.
    """
    n = len(text)
    before, common = np.full(n, -1), np.zeros(n, int)
    before[array[1:]] = array[:-1]
    follows = np.append(False, (before[1:] == before[:-1] + 1) & (before[:-1] >= 0) & (rest[1:] == rest[:-1] - 1))
    follows[1:] &= text[:-1] == text[np.maximum(before[:-1], 0)]
    at = np.flatnonzero((before >= 0) & ~follows)
    other, size, most = before[at], np.zeros(len(at), int), np.minimum(rest[at], n - before[at])
    up, down = powers(WORD_BASES[0], n + 1)
    total = np.concatenate([np.zeros(1, U), np.cumsum(mix(text.astype(U) + U(1)) * up[:-1])])
    for bit in range(int(most.max(initial=0)).bit_length() - 1, -1, -1):
        to = np.minimum(size + (1 << bit), most)
        same = (total[at + to] - total[at + size]) * down[at] == (total[other + to] - total[other + size]) * down[other]
        size = np.where(same, to, size)
    common[at] = size
    measured = np.maximum.accumulate(np.where(follows, 0, np.arange(n)))
    return before, np.maximum(common[measured] - (np.arange(n) - measured), 0)


def repeated_starts(pieces: list[np.ndarray], length: int = LENGTH) -> list[np.ndarray]:
    """Where in each piece of bytes a string of ``length`` starts that also starts elsewhere in any of them."""
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes + 1)
    text = np.zeros(ends[-1], np.int16)  # pieces are parted by a symbol below all others
    for p, end in zip(pieces, ends, strict=True):
        text[end - 1 - len(p) : end - 1] = p
        text[end - 1 - len(p) : end - 1] += 1
    array = suffix_array(text, length)
    rest = np.repeat(ends, sizes + 1) - 1 - np.arange(len(text))  # symbols before the piece ends
    before, common = common_prefixes(text, array[rest[array] >= length], rest)
    found = common >= length
    found[before[found]] = True
    return [np.flatnonzero(found[end - 1 - size : end]) for size, end in zip(sizes, ends, strict=True)]


def repeated_strings(pieces: list[np.ndarray], length: int = LENGTH) -> list[np.ndarray]:
    """As ``repeated_starts``, from a hash of every string: for any number of pieces that hold few strings each."""
    sizes = np.array([len(p) for p in pieces])
    hashes = []
    for t in Texts(np.concatenate(pieces), np.append(0, np.cumsum(sizes))).slices():
        at = np.arange(len(t.data))
        at = at[at + length <= np.repeat(t.offsets[1:], np.diff(t.offsets))]
        hashes.append(piece_hashes(t.data, at, at + length))
    _, which, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    ends = np.cumsum(np.maximum(sizes - length + 1, 0))
    return [np.flatnonzero(x) for x in np.split(times[which] > 1, ends[:-1])]


# --- dealing the corpus out --------------------------------------------------


class Stretches:
    """The stretches of some texts: all strings of ``LENGTH`` bytes that have one anchor, with the anchor's hash."""

    def __init__(self, t: Texts) -> None:
        n = len(t.data)
        at = np.arange(max(0, n - ANCHOR + 1))
        gram = piece_hashes(t.data, at, at + ANCHOR)
        # The place in the low bits makes the first of equal hashes the least.
        bits = U(max(1, n).bit_length())
        least = (gram >> bits << bits) | at.astype(U)
        width, have = LENGTH - ANCHOR + 1, 1
        while have < width:
            step = min(have, width - have)
            least, have = np.minimum(least[: len(least) - step], least[step:]) if len(least) > step else least[:0], have + step
        doc = np.searchsorted(t.offsets, np.arange(len(least)), side="right") - 1
        whole = np.flatnonzero(np.arange(len(least)) + LENGTH <= t.offsets[doc + 1])
        anchor = (least[whole] & ((U(1) << bits) - U(1))).astype(np.int64)
        first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (doc[whole][1:] != doc[whole][:-1]))) if len(whole) else whole
        self.start = whole[first]
        self.end = np.append(whole[np.append(first[1:], len(whole)) - 1], [])[: len(first)].astype(int) + LENGTH if len(first) else first
        self.doc, self.anchor = doc[self.start], anchor[first]
        self.key = gram[self.anchor] & ~U(1)  # the lowest bit is free to mark frequent anchors


def cut(data: np.ndarray, start: np.ndarray, end: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cuts stretches so that the strings of each part hold the anchor within ``CUT`` places.

    Returns the stretch, start and end of each part, and a key: the hash of what
    all strings with the anchor at these places have in common.
    """
    low, high = (anchor - end + LENGTH) // CUT, (anchor - start) // CUT
    times = high - low + 1
    of = np.repeat(np.arange(len(start)), times)
    place = low[of] + np.arange(len(of)) - np.repeat(np.cumsum(times) - times, times)
    last = anchor[of] - place * CUT
    first = last - CUT + 1
    key = piece_hashes(data, last, first + LENGTH)
    return of, np.maximum(start[of], first), np.minimum(end[of], last + LENGTH), key


ANCHOR_SCHEMA = ["part", "keys", "digests", "owners", "times"]


def _anchors(parts: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in texts(batch.column("text")).slices():
                s = Stretches(t)
                digest = piece_hashes(t.data, s.start, s.end).astype(np.uint32)  # only to count different ones
                part = (mix(s.key) % U(parts)).astype(np.int32)
                rows = packed_by_owner(part, text_ids(batch, t)[s.doc], keys=s.key, digests=digest)
                yield record_batch({"part" if k == "group" else k: x for k, x in rows.items()}, ANCHOR_SCHEMA)

    return emit


def _repeated_anchors(rows: pa.Table) -> pa.Table:
    """Tells each text its anchors that occur twice; the lowest bit of a key marks a frequent one."""
    key, digest, owner = unpacked(rows["keys"], U), unpacked(rows["digests"], np.uint32), owners(rows)
    order = np.lexsort((digest, key))
    key, digest, owner = key[order], digest[order], owner[order]
    first = runs(key)
    size = np.diff(np.append(first, len(key)))
    differs = np.append(True, (key[1:] != key[:-1]) | (digest[1:] != digest[:-1]))[: len(key)]
    different = np.add.reduceat(differs, first, dtype=np.int64) if len(first) else first
    twice = np.repeat(size > 1, size)
    out = packed(owner[twice], hits=(key | np.repeat(different > FREQUENT, size).astype(U))[twice])
    return pa.table({"group": out["group"].cast(pa.int64()), "hits": out["hits"]})


STRETCH_SCHEMA = ["part", "keys", "digests", "starts", "lengths", "bytes", "owners", "times"]


def _stretches(parts: int):
    """The stretches whose anchors repeat. Of equal ones in a slice, the bytes go along once: more add nothing."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in texts(batch.column("text")).slices():
                s = Stretches(t)
                doc, key = entries_per_row(batch.column("hits").slice(t.first, len(t)), U)
                frequent, place = (key & U(1)).astype(bool), mix((key & ~U(1)) + doc.astype(U))
                here = mix(s.key + s.doc.astype(U))
                wanted, whole = np.isin(here, place), np.isin(here, place[~frequent])
                many = np.flatnonzero(wanted & ~whole)
                of, start, end, key = cut(t.data, s.start[many], s.end[many], s.anchor[many])
                start, end = np.append(s.start[whole], start), np.append(s.end[whole], end)
                doc, key = np.append(s.doc[whole], s.doc[many][of]), np.append(s.key[whole], key)
                digest = piece_hashes(t.data, start, end)
                owner, part = text_ids(batch, t)[doc], (mix(key) % U(parts)).astype(np.int32)
                order = np.lexsort((owner, part))
                start, end, doc, key, digest, owner, part = (x[order] for x in (start, end, doc, key, digest, owner, part))
                by = np.argsort(digest, kind="stable")
                sent = np.zeros(len(by), bool)
                sent[by[runs(digest[by])]] = True
                rows = packed_by_owner(
                    part, owner, keys=key, digests=digest, starts=(start - t.offsets[doc]).astype(np.int64),
                    lengths=np.where(sent, end - start, start - end).astype(np.int32),
                )
                lows = runs(part)
                rows["bytes"] = pa.array(
                    [
                        b"".join(t.data[start[i] : end[i]].tobytes() for i in range(a, b) if sent[i])
                        for a, b in zip(lows, np.append(lows, len(part))[1:], strict=True)
                    ],
                    pa.binary(),
                )
                yield record_batch({"part" if k == "group" else k: x for k, x in rows.items()}, STRETCH_SCHEMA)

    return emit


def _match(pieces: list[int], data: np.ndarray, place: np.ndarray, length: np.ndarray, size: np.ndarray, found: list) -> None:
    """Notes what stretches that are there once have in common with the others of their anchors.

    Too many for a suffix array are parts of a cut anchor, whose strings differ in their edges only.
    """
    if pieces:
        find = repeated_starts if length[pieces].sum() <= 4 * SHARD_BYTES else repeated_strings
        for i, starts in zip(pieces, find([data[place[i] :][: length[i]] for i in pieces]), strict=True):
            if size[i] == 1:
                found[i] = starts


def _shard(rows: pa.Table) -> pa.Table:
    """Builds the suffix arrays of one part, anchor after anchor, and tells each text its repeated strings."""
    key, digest, start = unpacked(rows["keys"], U), unpacked(rows["digests"], U), unpacked(rows["starts"], np.int64)
    length, data, owner = unpacked(rows["lengths"], np.int32), unpacked(rows["bytes"], np.uint8), owners(rows)
    sent = np.maximum(length, 0).astype(np.int64)
    place, length = np.cumsum(sent) - sent, np.abs(length)
    order = np.lexsort((-sent, digest, key))
    first = runs(digest[order])
    size, one = np.diff(np.append(first, len(order))), order[first]
    # A stretch that is there twice is repeated as a whole. Of the others' arrays it needs to be a part once.
    found = [np.arange(n - LENGTH + 1) if k > 1 else np.zeros(0, int) for n, k in zip(length[one], size, strict=True)]
    anchor = runs(key[one])
    different = np.diff(np.append(anchor, len(one)))
    single = np.add.reduceat(size == 1, anchor) if len(anchor) else anchor
    mixed = np.flatnonzero((different > 1) & (single > 0))
    total = np.add.reduceat(length[one], anchor) if len(anchor) else anchor
    pieces: list[int] = []
    taken = 0
    for a, n, symbols in zip(anchor[mixed].tolist(), different[mixed].tolist(), total[mixed].tolist(), strict=True):
        pieces += range(a, a + n)
        taken += symbols
        if taken >= SHARD_BYTES:
            _match(pieces, data, place[one], length[one], size, found)
            pieces, taken = [], 0
    _match(pieces, data, place[one], length[one], size, found)
    texts_, spans = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for f, k, hits in zip(first, size, found, strict=True):
        if len(hits):
            begin = np.flatnonzero(np.append(True, hits[1:] != hits[:-1] + 1))
            low, high = hits[begin], hits[np.append(begin[1:], len(hits)) - 1]
            for i in order[f : f + k]:
                texts_.append(np.full(len(low), owner[i]))
                spans.append(((start[i] + low) << 20) | (high - low))
    out = packed(np.concatenate(texts_), removed=np.concatenate(spans))
    return pa.table({"group": out["group"].cast(pa.int64()), "removed": out["removed"]})


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for t in texts(batch.column("text")).slices():
            doc, entry = entries_per_row(batch.column("removed").slice(t.first, len(t)), np.int64)
            low = t.offsets[doc] + (entry >> 20)
            high = low + (entry & ((1 << 20) - 1)) + LENGTH
            right = high <= t.offsets[doc + 1]
            edge = np.zeros(len(t.data) + 1, int)
            np.add.at(edge, low[right], 1)
            np.add.at(edge, high[right], -1)
            gone = np.cumsum(edge)[:-1] > 0
            total = np.concatenate([[0], np.cumsum(gone)])
            removed = total[t.offsets[1:]] - total[t.offsets[:-1]]
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            inner = t.offsets[:-1][t.offsets[:-1] < len(gone)]
            opens[inner] = gone[inner]
            count = np.concatenate([[0], np.cumsum(opens)])
            data, size = t.data[~gone], np.diff(t.offsets)
            ends = np.cumsum(size - removed)
            columns = [
                batch.column("doc_id").slice(t.first, len(t)), pa.array(size), pa.array(removed),
                pa.array(count[t.offsets[1:]] - count[t.offsets[:-1]]),
                pa.array([data[b - n : b].tobytes() for b, n in zip(ends, size - removed, strict=True)], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (bytes) of every row of ``docs``.

    A byte of a text's UTF-8 form goes if a string of 400 bytes around it
    occurs anywhere else, in any text or place; all copies go. ``n_spans``
    counts the gaps. NULL and empty texts keep nothing and lose nothing.
    Rows that repeat a doc_id count as texts of their own; where their texts
    differ, each is judged with the places found for that doc_id.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    stages = Stages(spark, "repeated-bytes")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)

    anchors = docs.mapInArrow(_anchors(parts), "part int, keys binary, digests binary, owners binary, times binary")
    hits = stages.store(anchors.groupBy("part").applyInArrow(_repeated_anchors, "group long, hits binary"), "anchors")
    kinds = "part int, keys binary, digests binary, starts binary, lengths binary, bytes binary, owners binary, times binary"
    stretches = with_entries(docs, hits, "hits", "inner").mapInArrow(_stretches(parts), kinds)
    repeats = stages.store(stretches.groupBy("part").applyInArrow(_shard, "group long, removed binary"), "repeats")
    return with_entries(docs, repeats, "removed", "left").mapInArrow(
        _kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, removed bytes and gaps, and a digest of the bytes that stay."""
    kept = remove_repeated_bytes(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
