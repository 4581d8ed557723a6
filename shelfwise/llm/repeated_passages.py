"""Removal of word passages that stood in an earlier place of the corpus.

Every text is cut into blocks of 10 words that don't overlap; their hashes are
the index. Every rolling window of 10 words, of any text, probes it. A passage of
20 words always holds a whole block, so wherever it is repeated, one of its
windows hits the block of the other place. Each hit is then extended: the
20-word windows around it are compared with those of all other places, the first
place keeps its words, and neighbouring windows grow together into the longest
repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.packed import entries_per_row, owners, packed, packed_by_owner, runs, unpacked
from shelfwise.llm.tables import Stages, table
from shelfwise.llm.text_arrays import Texts, U, mix, piece_hashes, texts, window_hashes, word_bounds

PASSAGE = 20
BLOCK = PASSAGE // 2
PART_ENTRIES = 2_000_000  # windows that one task compares
NO_ID = np.iinfo(np.int64).max  # stands for a NULL doc_id, after all others


class Words:
    """The words of some texts: their bounds, text numbers, places in their text and hashes."""

    def __init__(self, t: Texts) -> None:
        self.start, self.end, self.doc = word_bounds(t)
        self.count = np.bincount(self.doc, minlength=len(t))
        self.place = np.arange(len(self.doc)) - (np.cumsum(self.count) - self.count)[self.doc]
        self.data = t.data

    def windows(self, k: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the hash of each window of k words that lies in one text."""
        value = window_hashes(piece_hashes(self.data, self.start, self.end, seed), k, seed)
        at = np.flatnonzero(self.place[: len(value)] + k <= self.count[self.doc[: len(value)]])
        return at, value[at]


def text_ids(batch: pa.RecordBatch, t: Texts) -> np.ndarray:
    return batch.column("doc_id").slice(t.first, len(t)).cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)


def record_batch(columns: dict[str, pa.Array], schema: list[str]) -> pa.RecordBatch:
    """A batch of the schema's columns; those that aren't given are NULL."""
    n = len(next(iter(columns.values())))
    kinds = [{"part": pa.int32(), "group": pa.int64()}.get(c, pa.binary()) for c in schema]
    arrays = [columns[c].cast(kind) if c in columns else pa.nulls(n, kind) for c, kind in zip(schema, kinds, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema)


def findings(owner: np.ndarray, parts: int, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Entries packed for groups of documents: a row for each document would be far more rows than there is to say."""
    return packed_by_owner((mix(owner.astype(U)) % U(parts)).astype(np.int64), owner, **columns)


PROBE_SCHEMA = ["part", "keys", "owners", "times", "group", "hits"]


def _probes(parts: int):
    """Every rolling window's hash, with its lowest bit saying whether it is a block of the index.

    Windows that some texts of one slice share are hits at once; one of them still tells the other slices.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in texts(batch.column("text")).slices():
                w, ids = Words(t), text_ids(batch, t)
                at, value = w.windows(BLOCK)
                value &= ~U(1)
                indexed = (w.place[at] % BLOCK == 0).astype(U)
                order = np.argsort(value, kind="stable")
                first = runs(value[order])
                times = np.diff(np.append(first, len(order)))
                often = np.repeat(times > 1, times)
                if often.any():
                    local = order[often]
                    low = value[local].astype(np.uint32)
                    yield record_batch(findings(ids[w.doc[at[local]]], parts, hits=low), PROBE_SCHEMA)
                one = order[first]
                key = value[one] | np.bitwise_or.reduceat(indexed[order], first) if len(order) else value
                key, owner = key.copy(), ids[w.doc[at[one]]]
                sent = packed_by_owner((mix(value[one]) % U(parts)).astype(np.int32), owner, keys=key)
                yield record_batch({"part" if k == "group" else k: x for k, x in sent.items()}, PROBE_SCHEMA)

    return emit


def _hits(rows: pa.Table, parts: int) -> pa.RecordBatch:
    """The windows of each text that are a block of another place, or the other way round."""
    key, owner = unpacked(rows["keys"], U), owners(rows)
    order = np.argsort(key, kind="stable")
    key, owner = key[order], owner[order]
    start = runs(key >> U(1))
    size = np.diff(np.append(start, len(key)))
    indexed = np.bitwise_or.reduceat(key & U(1), start) if len(key) else key
    hit = np.repeat((size > 1) & (indexed == 1), size)
    found = findings(owner[hit], parts, hits=(key[hit] & ~U(1)).astype(np.uint32))
    return record_batch(found, ["group", "owners", "times", "hits"])


PASSAGE_SCHEMA = ["part", "keys", "more", "starts", "owners", "times", "group", "removed"]


def _extended(parts: int):
    """The passages around each text's hits: those that the slice has had before are repeats, the others are sent on."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in texts(batch.column("text")).slices():
                w, ids = Words(t), text_ids(batch, t)
                doc, low = entries_per_row(batch.column("hits").slice(t.first, len(t)), np.uint32)
                at, value = w.windows(BLOCK)
                mine = (w.doc[at].astype(U) << U(32)) | (value & ~U(1)).astype(np.uint32)
                hit = np.zeros(len(w.doc) + 1, int)
                hit[at[np.isin(mine, (doc.astype(U) << U(32)) | low)] + 1] = 1
                before = np.cumsum(np.append(hit, np.zeros(PASSAGE, int)))
                at, value = w.windows(PASSAGE)
                around = before[at + PASSAGE - BLOCK + 1] > before[at]
                at, value, more = at[around], value[around], w.windows(PASSAGE, 1)[1][around].astype(np.uint32)
                owner, start = ids[w.doc[at]], w.place[at].astype(np.uint32)
                order = np.lexsort((start, owner, more, value))
                value, more, owner, start = value[order], more[order], owner[order], start[order]
                new = np.ones(len(value), bool)
                new[1:] = (value[1:] != value[:-1]) | (more[1:] != more[:-1])
                # A passage at the place of the first one is the same place: its row is repeated.
                first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
                old = (owner != owner[first]) | (start != start[first])
                yield record_batch(_removed(owner[old], start[old], value[old], parts), PASSAGE_SCHEMA)
                value, more, owner, start = value[new], more[new], owner[new], start[new]
                part = (mix(value) % U(parts)).astype(np.int32)
                sent = packed_by_owner(part, owner, keys=value, more=more, starts=start)
                yield record_batch({"part" if k == "group" else k: x for k, x in sent.items()}, PASSAGE_SCHEMA)

    return emit


def _removed(owner: np.ndarray, start: np.ndarray, value: np.ndarray, parts: int) -> dict[str, pa.Array]:
    """Repeated passages by text: the place and, since a doc_id may stand on several texts, half of the hash."""
    return findings(owner, parts, removed=(start.astype(U) << U(32)) | (value & U(0xFFFFFFFF)))


def _later(rows: pa.Table, parts: int) -> pa.RecordBatch:
    """All passages but the first of each, by doc_id and place."""
    value, more = unpacked(rows["keys"], U), unpacked(rows["more"], np.uint32)
    start, owner = unpacked(rows["starts"], np.uint32), owners(rows)
    order = np.lexsort((start, owner, more, value))
    value, more, owner, start = value[order], more[order], owner[order], start[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (more[1:] != more[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    old = (owner != owner[first]) | (start != start[first])
    return record_batch(_removed(owner[old], start[old], value[old], parts), ["group", "owners", "times", "removed"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its repeated passages, the words that stay joined by single spaces."""
    for batch in batches:
        for t in texts(batch.column("text")).slices():
            w = Words(t)
            doc, entry = entries_per_row(batch.column("removed").slice(t.first, len(t)), U)
            at = (np.cumsum(w.count) - w.count)[doc] + (entry >> U(32)).astype(np.int64)
            right = (entry >> U(32)).astype(np.int64) + PASSAGE <= w.count[doc]
            at, entry = at[right], entry[right]
            own = np.zeros(len(w.doc), U)
            if len(at):
                starts, value = w.windows(PASSAGE)
                own[starts] = value
            at = at[(own[at] & U(0xFFFFFFFF)) == (entry & U(0xFFFFFFFF))]
            cover = np.zeros(len(w.doc) + PASSAGE + 1, int)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + PASSAGE, -1)
            stays = np.cumsum(cover)[: len(w.doc)] == 0

            # Each word that stays takes the byte after it along, as its space; the last one of a text doesn't.
            doc = w.doc[stays]
            last = np.append(doc[1:] != doc[:-1], True) if len(doc) else np.zeros(0, bool)
            edge = np.zeros(len(t.data) + 2, int)
            np.add.at(edge, w.start[stays], 1)
            np.add.at(edge, w.end[stays] + ~last, -1)
            mask = np.cumsum(edge)[: len(t.data)] > 0
            data = np.where((t.data >= 9) & (t.data <= 13), 32, t.data).astype(np.uint8)[mask]
            offsets = np.concatenate([[0], np.cumsum(mask)])[t.offsets].astype(np.int64)
            text = pa.LargeStringArray.from_buffers(len(t), pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes()))
            removed = np.bincount(w.doc[~stays], minlength=len(t))
            columns = [batch.column("doc_id").slice(t.first, len(t)), pa.array(w.count), pa.array(removed), text.cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])


def with_entries(docs: DataFrame, entries: DataFrame, name: str, how: str) -> DataFrame:
    """Documents with the packed entries of their doc_id, as a list."""
    lists = entries.groupBy("group").agg(F.collect_list(name).alias(name))
    key: Column = F.coalesce(F.col("doc_id"), F.lit(int(NO_ID))) == F.col("group")
    return docs.join(lists, key, how).select("doc_id", "text", name)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (text) of every row of ``docs`` (``doc_id``, ``text``).

    A word goes if a window of 20 words around it also starts in an earlier
    place: in a smaller doc_id (NULL comes last), or earlier in the same text.
    Rows that repeat a doc_id and its text are the same place, and each keeps
    what the first keeps. Texts without words (NULL, empty) keep an empty text.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    stages = Stages(spark, "passages")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // (6 * PART_ENTRIES))

    kinds = "part int, keys binary, owners binary, times binary, group long, hits binary"
    probes = docs.mapInArrow(_probes(parts), kinds)
    found = _by_document(stages.store(_both(probes, _hits, "hits", parts), "hits"), "hits", np.uint32)

    kinds = "part int, keys binary, more binary, starts binary, owners binary, times binary, group long, removed binary"
    passages = with_entries(docs, found, "hits", "inner").mapInArrow(_extended(parts), kinds)
    repeats = _by_document(stages.store(_both(passages, _later, "removed", parts), "repeats"), "removed", U)
    return with_entries(docs, repeats, "removed", "left").mapInArrow(
        _kept, "doc_id long, n_words long, n_removed long, kept string"
    )


def _both(sent: DataFrame, compare, name: str, parts: int) -> DataFrame:
    """What one slice found by itself, and what comparing the slices finds; every row goes to its part once."""

    def either(rows: pa.Table) -> pa.Table:
        known = rows.filter(pa.compute.is_null(rows["part"])).select(["group", "owners", "times", name])
        found = compare(rows.filter(pa.compute.is_valid(rows["part"])), parts)
        return pa.concat_tables([known, pa.Table.from_batches([found])])

    # Known findings only pass through, spread as evenly as their documents.
    to = F.coalesce(F.col("part").cast("long"), F.col("group"))
    kinds = f"group long, owners binary, times binary, {name} binary"
    return sent.groupBy(to.alias("to")).applyInArrow(lambda rows: either(rows), kinds)


def _by_document(found: DataFrame, name: str, dtype: type) -> DataFrame:
    """Findings of groups of documents as a row for each document, ``group`` being its doc_id."""

    def regroup(rows: pa.Table) -> pa.Table:
        out = packed(owners(rows), **{name: unpacked(rows[name], dtype)})
        return pa.table({"group": out["group"].cast(pa.int64()), name: out[name]})

    return found.groupBy("group").applyInArrow(lambda rows: regroup(rows), f"group long, {name} binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word count, removed words and a digest of the text that stays."""
    kept = remove_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
