"""Empty tables, the likeness of fingerprints against a plain version, and ids that are too large."""

import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex

from logtide.llm import bulk_packing, line_runs, packed_output, quality, repeated_bytes, secrets, simhash, spotsigs
from logtide.llm.tokens import ranks_path


@pytest.mark.parametrize("apply", [
    line_runs.drop_repeated_runs,
    repeated_bytes.remove_repeats,
    simhash.near_duplicates,
    secrets.find_secrets,
    quality.judge,
    spotsigs.compare_edited,
    lambda docs: packed_output.packed_rows(docs, ranks_path()),
    lambda docs: bulk_packing.pack_documents(docs, ranks_path()),
], ids=["line runs", "repeated bytes", "simhash", "secrets", "quality", "fingerprints", "packed rows", "bulk packing"])
def test_empty_table_gives_empty_result(spark, apply):
    assert apply(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def plain_signatures(text: str) -> set:
    """Pairs of other words of which the first follows a common word, or all words where there is no pair."""
    words, after = [], False
    for word in regex.findall(r"\p{L}+", text.lower()):
        if word in spotsigs.COMMON_WORDS:
            after = True
        else:
            words.append((word, after))
            after = False
    if after:  # a common word at the end stands before an empty word
        words.append(("", True))
    pairs = {(a, b) for (a, spot), (b, _) in zip(words, words[1:]) if spot}
    return pairs or {tuple(w for w, _ in words if w)}


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def test_likeness_equals_a_plain_version(spark):
    texts = {
        1: "The harbour master wrote to the pilots that fog is coming from the north sea before noon.",
        2: "The harbour master wrote to the pilots that rain is coming from the north sea after noon.",
        3: "menu login search",
        4: "Der Hafen und die Stadt liegen an einem Fluss, den Schiffe von dem Meer aus erreichen",
        5: "The harbour master was asked to",
        6: "",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in spotsigs.compare_edited(docs).collect()}
    assert set(rows) == set(texts)
    for key, text in texts.items():
        following = texts[key % len(texts) + 1]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        own = plain_signatures(text)
        assert rows[key]["edited"] == edited
        assert rows[key]["near_edited"] == pytest.approx(jaccard(own, plain_signatures(edited)))
        assert rows[key]["near_next"] == pytest.approx(jaccard(own, plain_signatures(following)))
    assert 0 < rows[1]["near_next"] < 1


def test_repeated_bytes_refuses_ids_it_cannot_hold(spark):
    docs = lambda key: spark.createDataFrame([(key, "some text")], "doc_id long, text string")
    assert repeated_bytes.remove_repeats(docs((1 << 47) - 1)).first()["doc_id"] == (1 << 47) - 1
    with pytest.raises(Exception, match="47 bits"):
        repeated_bytes.remove_repeats(docs(1 << 47)).collect()


def test_texts_that_share_less_than_a_string_are_not_compared():
    shared = b"sixteen and more bytes"
    a, b, c, d = (bytes(random.Random(n).choices(range(97, 123), k=60)) for n in range(4))

    def found(texts):
        rows = pa.Table.from_arrays([pa.array([i << repeated_bytes.TEXT_BITS for i in range(len(texts))]), pa.array(texts)], ["doc", "text"])
        segments = pa.Table.from_batches(repeated_bytes._anchor_rows(50)(rows.to_batches()))
        ordered = segments.append_column("high", pc.shift_right(segments["anchor"], 2 * repeated_bytes.SIDE_BITS)).sort_by(
            [("high", "ascending"), ("doc", "ascending")]).drop_columns("high")
        return sum(b.num_rows for b in repeated_bytes._sort_out(50)(ordered.to_batches()))

    assert found([a + shared + b, c + shared + d]) == 0
    assert found([a + shared * 3 + b, c + shared * 3 + d]) > 0
