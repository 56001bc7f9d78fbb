"""Byte-level BPE: the fold over places of tokens, and the words and vocabularies that it does not take."""

import base64
import random

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from logtide.llm import byte_bpe
from logtide.llm.tokens import load_encoding, load_ranks, ranks_path


def encoded(spark, texts: list[str], path: str) -> list[tuple[list[int], bytes]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = byte_bpe.encode_and_decode(docs, path).orderBy("doc_id").collect()
    return [(r["ids"], bytes(r["decoded"])) for r in rows]


def test_words_are_merged_by_the_places_of_their_tokens(spark):
    rng, ranks = random.Random(7), load_ranks(ranks_path())
    words = ["".join(rng.choices(["the", "ing", "an", "é", "s", "aa", "qz"], k=rng.randint(1, 15))).encode() for _ in range(500)]
    words += [b"a" * n for n in range(1, byte_bpe.LONGEST + 1)]
    steps, nodes = byte_bpe.search_tree(ranks)
    places = byte_bpe.token_places(words, pd.Index(steps), nodes).to_pylist()
    rows = spark.createDataFrame(list(enumerate(places)), "i int, places array<struct<ends bigint, span bigint, token bigint>>")
    found = rows.select("i", byte_bpe.merge_places(F.col("places")).alias("ids")).collect()
    encoding = load_encoding(ranks_path())
    assert len(found) == len(words)
    for row in found:
        assert row["ids"] == encoding.encode_ordinary(words[row["i"]].decode())


def test_words_around_the_longest_and_odd_splits(spark):
    letters = "".join(random.Random(3).choices("aeinrst", k=200))
    texts = [letters[:n] for n in (61, 62, 63, 64, 200)] + [" " + letters[:n] for n in (60, 61, 62, 63)]
    texts += ["it's 'll 're'dd 'S 'x  'ves ''s' s", " x 　 12½ ²³ á _x __ \x1c\x85 '\n 's \r\n\t", " " * 70 + "x" + " " * 63]
    encoding = load_encoding(ranks_path())
    assert encoded(spark, texts, ranks_path()) == [(encoding.encode_ordinary(t), t.encode()) for t in texts]


def test_vocabulary_with_a_merge_to_a_lower_rank(spark, tmp_path):
    tokens = [bytes([b]) for b in range(256)] + [b"abc", b"ab"]
    path = tmp_path / "ranks"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    assert byte_bpe.ranks_rise(load_ranks(ranks_path())) and not byte_bpe.ranks_rise(load_ranks(str(path)))
    texts = ["abcabc", "ab cabcab", ""]
    encoding = load_encoding(str(path))
    assert encoded(spark, texts, str(path)) == [(encoding.encode_ordinary(t), t.encode()) for t in texts]


def test_known_words_are_forgotten_in_time(monkeypatch):
    monkeypatch.setattr(byte_bpe, "KNOWN_WORDS", 3)
    monkeypatch.setattr(byte_bpe, "DOCS_PER_BATCH", 2)
    texts = ["one two three", "four one", "five six", "", "one six", "two two", "seven"]
    docs = pa.RecordBatch.from_pydict({"key": list(range(len(texts))), "text": texts})
    tree, encoding = byte_bpe.search_tree(load_ranks(ranks_path())), load_encoding(ranks_path())
    rows = [r for b in byte_bpe._refer(iter([docs]), tree, longest=0) for r in b.to_pylist()]
    assert sum(bool(r["fresh"]) for r in rows) == 2
    for r in rows:  # stands in for the fold
        word = bytes(r.pop("units") or b"")
        r["word"] = {"ids": encoding.encode_ordinary(word.decode()), "decoded": word} if word else None
        r["words"] = r["words"] or []
    kind = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.binary())])
    schema = pa.schema([*[byte_bpe.ROWS.field(c) for c in ("fresh", "key", "words")], ("word", kind)])
    whole = byte_bpe._assemble(iter([pa.RecordBatch.from_pylist(rows, schema=schema)]))
    assert [tuple(r.values()) for b in whole for r in b.to_pylist()] == [
        (i, encoding.encode_ordinary(t), t.encode()) for i, t in enumerate(texts)]
