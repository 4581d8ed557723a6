"""Secret scan: known key formats, and strings too random to be words.

Three patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal runs. Beside them, a window slides over every long unbroken string
and keeps the Shannon entropy of the characters in it, updated by the one that
enters and the one that leaves. Hexadecimal and mixed strings have their own
bars, since fewer symbols can carry less. Strings on the allow-list, such as
file paths and identifiers in words, are left alone, and so are placeholders
with the letters and digits joined to them; what else is in the string is not.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import table

# Kinds of findings, in the order in which those of one start are listed.
ASSIGN, ACCESS, HEX, ENTROPY = KINDS = ("assign", "access", "hex", "entropy")

ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
NAMES = ("passw", "secret", "token", "api")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{32,}")  # as long as it goes, so the same as all runs less the short ones

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
HEX_ONLY = re.compile(r"[0-9a-f]+|[0-9A-F]+")
# Least bits per character in a window: of at most 4 for 16 symbols, of at most 4.32 for 20 characters.
HEX_BITS, MIXED_BITS = 3.0, 3.7

ALLOWED = re.compile(
    r"""
      [a-zA-Z]+                                     # letters alone: a long word, not a key
    | [0-9]+                                        # digits alone: an id or a time
    | (?:[a-z]+|[0-9]{1,4})(?:[-_/+=](?:[a-z]+|[0-9]{1,4})?)*         # words and short numbers joined up
    | [0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}    # a UUID
    """,
    re.VERBOSE | re.IGNORECASE,
)
# A word that says that the string stands in for a key, and how far to each side that can hold.
PLACEHOLDER = re.compile(r"example|sample|placeholder|xxxx|0000000", re.IGNORECASE)
PLACEHOLDER_REACH = 40
JOINTS = "-_/+="
_TERM = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]  # of a character seen c times


def random_runs(text: str, least_bits: float) -> Iterator[tuple[int, int]]:
    """Maximal runs of windows of ``WINDOW`` characters with at least ``least_bits`` of entropy each."""
    counts: dict[str, int] = {}
    total, start, end = 0.0, -1, -1
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        total += _TERM[n + 1] - _TERM[n]
        counts[c] = n + 1
        if i + 1 < WINDOW:
            continue
        if math.log2(WINDOW) - total / WINDOW >= least_bits:
            first = i + 1 - WINDOW
            if start >= 0 and first > end:
                yield start, end
                start = -1
            start, end = (first if start < 0 else start), i + 1
        old = text[i + 1 - WINDOW]
        n = counts[old]
        total += _TERM[n - 1] - _TERM[n]
        counts[old] = n - 1
    if start >= 0:
        yield start, end


def _stand_ins(run: str) -> Iterator[tuple[int, int]]:
    """The placeholders in an unbroken string, each with the letters and digits joined to it."""
    for m in PLACEHOLDER.finditer(run):
        start, end = m.span()
        while start > max(0, m.start() - PLACEHOLDER_REACH) and run[start - 1] not in JOINTS:
            start -= 1
        while end < min(len(run), m.end() + PLACEHOLDER_REACH) and run[end] not in JOINTS:
            end += 1
        yield start, end


def _pieces(run: str, cuts: list[tuple[int, int]]) -> Iterator[tuple[int, str]]:
    """What is left of a string without the cuts, and where; characters that joined it to a cut go too."""
    at = 0
    for start, end in [*sorted(cuts), (len(run), len(run))]:
        if start - at >= WINDOW:
            piece = run[at:start]
            if start < len(run):
                piece = piece.rstrip(JOINTS)
            left = piece.lstrip(JOINTS) if at else piece
            yield at + len(piece) - len(left), left
        at = max(at, end)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each finding, by start and then kind; places count characters, ``end`` is exclusive.

    What the patterns find is not listed again as a random string, but the rest of its string is looked at.
    """
    if not text:
        return []
    out = []
    low = text.lower()
    if any(name in low for name in NAMES):
        out += [(0, *m.span()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        out += [(1, *m.span()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 16]
    out += [(2, *m.span()) for m in HEX_RUN.finditer(text)]
    known = list(out)
    for m in CANDIDATE.finditer(text):
        if ALLOWED.fullmatch(m[0]):
            continue
        low, high = m.span()
        cuts = [(max(a, low) - low, min(b, high) - low) for _, a, b in known if a < high and low < b]
        for at, piece in _pieces(m[0], [*cuts, *_stand_ins(m[0])]):
            if not ALLOWED.fullmatch(piece):
                bits = HEX_BITS if HEX_ONLY.fullmatch(piece) else MIXED_BITS
                out += [(3, low + at + a, low + at + b) for a, b in random_runs(piece, bits)]
    return [(KINDS[k], a, b) for a, k, b in sorted((a, k, b) for k, a, b in out)]


SPANS = "array<struct<kind:string,start:int,end:int>>"


def secret_spans(text: Column) -> Column:
    """The findings in a text, as ``find_secrets`` gives them; none for NULL or an empty text."""

    @F.pandas_udf(SPANS)
    def scan(column: pd.Series) -> pd.Series:
        return column.map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)])

    return scan(text)


def redact(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every finding in ``text`` replaced by ``mask``; ``n_chars``, if there, follows.

    Texts without findings, NULL and empty ones stay as they are.
    """

    @F.pandas_udf("string")
    def clean(column: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            at, kept = 0, []
            for _, start, end in find_secrets(text):
                if end > at:
                    if start >= at:
                        kept += [text[at:start], mask]
                    at = end
            return "".join([*kept, text[at:]]) if kept else text

        return column.map(one)

    out = docs.withColumn("text", clean("text"))
    if "n_chars" in docs.columns:
        changed = F.col("n_chars").isNotNull()
        out = out.withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)))
    return out


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def scanned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts per pattern, a digest of the patterns' spans, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda x: x["kind"] != ENTROPY)
    return docs.select(
        "doc_id", *[count(kind) for kind in KINDS],
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"),
    )
