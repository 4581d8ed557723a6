"""Token alignment against a plain walk over both lists of tokens of each whole text."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from shelfwise.llm import alignment


def expected(texts):
    """``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and digest of each text."""
    home = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(home, alignment.FIRST))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(home, alignment.SECOND))
    letters = {x: i for i, x in enumerate(_letters())}
    found, documents = [], Counter()
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("\u2581", " ").encode() for i in ids_b]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            found.append(None)
            continue
        end_a = [sum(map(len, bytes_a[: k + 1])) for k in range(len(ids_a))]
        end_b = [sum(map(len, bytes_b[: k + 1])) for k in range(len(ids_b))]
        groups, low = [], 0
        for cut in sorted(set(end_a) & set(end_b)):
            groups.append(([i for i, e in zip(ids_a, end_a) if low < e <= cut], [i for i, e in zip(ids_b, end_b) if low < e <= cut]))
            low = cut
        links = [(x, y) for p, q in groups for x in p for y in q]
        found.append((len(ids_a), len(ids_b), groups, links))
        documents.update(set(links))
    top = defaultdict(int)
    for (x, _), n in documents.items():
        top[x] = max(top[x], n)
    out = []
    for f in found:
        if f is None:
            out.append((0, 0, 0, 0, 0, 0, ""))
            continue
        spelled = ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in f[2])
        best = sum(documents[x] == top[x[0]] for x in f[3])
        out.append((f[0], f[1], len(f[2]), len(f[3]), best, sum(documents[x] for x in f[3]), sha256(spelled.encode()).hexdigest()))
    return out


def _letters():
    """The letter of each byte, read off the decoder."""
    decode = ByteLevel().decode
    found = {}
    for code in range(33, 400):
        found.setdefault(decode([chr(code)]), chr(code))
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(x) if x in plain else chr(next(rest)) for x in range(256)]


def odd_texts():
    """Texts made up for the test: white space of all kinds, signs, special tokens, other scripts, long runs."""
    draw = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "\u00a0", "\u3000", "\u2581", "a", "The", "don't", "é", "über", "ß", "12", "3,4", "--", "<s>",
             "<|endoftext|>", "<0x41>", "<unk>", "日本", "語", "\U0001f600", "haha", "=", "\x00", "\u0301", "\u1680", "\u0085", "."]
    mixed = ["".join(draw.choice(parts) for _ in range(draw.randint(1, 25))) for _ in range(600)]
    return [None, "", " ", "  ", "\n", "a ", "a  ", " a", "ha" * 700, "=" * 999, "word " * 500, "The cat. The dog."] * 2 + mixed


def test_registered_query_equals_plain_walk(spark, tmp_path):
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("batch", F.lit("x"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in alignment.aligned_documents(spark, str(tmp_path)).collect()}
    want = expected(texts)
    assert [i for i, t in enumerate(texts) if got[i] != want[i]] == []


def test_real_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    short = [d for d in docs if len(d.text) < 3000]
    df = spark.createDataFrame(short)
    home = os.environ["TOKENIZER_DIR"]
    found = alignment.align_tokens(df, os.path.join(home, alignment.FIRST), os.path.join(home, alignment.SECOND))
    got = {r.doc_id: (*tuple(r)[1:-1], sha256(r.groups.encode()).hexdigest()) for r in found.collect()}
    assert got == {d.doc_id: w for d, w in zip(short, expected([d.text for d in short]))}


def test_long_text_and_empty_table(spark):
    home = os.environ["TOKENIZER_DIR"]
    files = os.path.join(home, alignment.FIRST), os.path.join(home, alignment.SECOND)
    words = " ".join(f"word{i % 1000}" for i in range(600_000))
    docs = spark.createDataFrame([(1, words), (None, "The end"), (1, "The end")], "doc_id long, text string")
    got = {(r.doc_id, r.n_a): r for r in alignment.align_tokens(docs, *files, spell=False).collect()}
    assert len(got) == 3
    long = max(got.values(), key=lambda r: r.n_a)
    one = alignment.align_tokens(spark.createDataFrame([(1, words[: words.index(" word0", 9)])], docs.schema), *files).first()
    assert (long.n_a, long.n_b, long.n_links) == (600 * one.n_a, 600 * one.n_b, 600 * one.n_links)
    assert alignment.align_tokens(docs.where("false"), *files).collect() == []
