"""Rearrange documents so that a model learns to fill in their middle.

A document is cut at two places between words. Its three parts are written
with a mark before each, either as prefix, suffix, middle or as suffix, prefix,
middle, so that a model that reads left to right meets the middle last. Some
documents stay plain.

No task needs a whole document in its output. Texts leave the first step as
short pieces, keyed by document and position in the output. A secondary sort
(partitioned by document, sorted by position within each partition) brings
them back as a stream, which is digested piece by piece. To restore the texts,
the stream's marks tell where each piece was, and the partitions are sorted
again by that.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.common import text_or_empty

# A unit is a word with the space before it; space at the end of a text is one more.
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
ORIGINAL = {PREFIX.encode(): 0, MIDDLE.encode(): 1, SUFFIX.encode(): 2}  # the parts as the text had them
PIECE_UNITS = 1024

KEY = "doc_id bigint, text_hash binary"
ABOUT = "n bigint, form string, prefix_chars bigint, middle_chars bigint"
PIECES = f"{KEY}, position bigint, data binary, {ABOUT}"
PARTS = f"{KEY}, part int, position bigint, data binary, {ABOUT}, copies bigint, output_sha256 string"
DIGESTS = f"doc_id bigint, {ABOUT}, output_sha256 string, restored_sha256 string"


def _kinds(schema: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in schema.split(", "))])


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = _kinds(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.types)] if rows
                                      else [pa.array([], k) for k in kinds.types], schema=kinds)


def plan(doc_id: int | None, text: str, ends: list[int], seed: int, percent: int, suffix_first: int) -> tuple[str, int, int]:
    """(form, units in the prefix, units up to the end of the middle), drawn from the id alone."""
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, rearranged, order = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or rearranged % 100 >= percent or any(mark in text for mark in MARKS):
        return "plain", 0, 0
    first, second = sorted((a % (len(ends) + 1), b % (len(ends) + 1)))
    return "spm" if order % 100 < suffix_first else "psm", first, second


def _pieces(doc_id: int | None, text: str, seed: int, percent: int, suffix_first: int) -> Iterator[tuple]:
    """The pieces of a document in output order."""
    ends = [m.end() for m in UNIT.finditer(text)]
    form, first, second = plan(doc_id, text, ends, seed, percent, suffix_first)
    at = lambda unit: ends[unit - 1] if unit else 0
    prefix, middle, suffix = (PREFIX, 0, first), (MIDDLE, first, second), (SUFFIX, second, len(ends))
    parts = {"plain": [("", 0, len(ends))], "psm": [prefix, suffix, middle], "spm": [suffix, prefix, middle]}[form]
    about = (len(ends), form, *((None, None) if form == "plain" else (at(first), at(second) - at(first))))
    name, position = xxhash.xxh3_128_digest(text.encode()), 0
    for mark, start, end in parts:
        for unit in range(start, max(end, start + 1), PIECE_UNITS):
            data = text[at(unit):at(min(unit + PIECE_UNITS, end))]
            yield doc_id, name, position, ((mark if unit == start else "") + data).encode(), *about
            position += 1


def rearrange(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, percent: int = 50,
              suffix_first: int = 80) -> DataFrame:
    """The rearranged documents as pieces, in order within each partition.

    Of 100 documents about ``percent`` are rearranged, and of 100 of these
    about ``suffix_first`` begin with the suffix. Texts that are null, empty or
    hold a mark stay plain. Joining ``data`` of a document by ``position`` gives
    its output. Rows that agree in id and text give the same pieces, each as
    often as the row is there. An empty table gives no pieces, and other
    columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows += _pieces(doc_id, value.as_py(), seed, percent, suffix_first)
                if len(rows) >= 4096:
                    yield _batch(rows, PIECES)
                    rows = []
            yield _batch(rows, PIECES)

    pieces = docs.select(F.col(key).cast("bigint").alias("doc_id"), text_or_empty(text).alias("text")).mapInArrow(run, PIECES)
    return pieces.repartition("doc_id", "text_hash").sortWithinPartitions("doc_id", "text_hash", "position")


def _digest_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces in output order -> the same without marks, named by their part of the text, and the output's digest.

    The digest comes in a row of its own, sorted behind the document's pieces.
    """
    document = place = digest = last = None
    copies = part = 0
    end = lambda: (*document, 3, 0, b"", *last, copies, digest.hexdigest())
    for batch in batches:
        rows = []
        for doc_id, name, position, data, *about in zip(*(c.to_pylist() for c in batch.columns)):
            if (doc_id, name) != document:
                if document is not None:
                    rows.append(end())
                document, place, digest, copies, part = (doc_id, name), None, hashlib.sha256(), 0, 0
            copies += position == 0
            if position == place:  # the piece of a repeated row
                continue
            place, last = position, about
            digest.update(data)
            if about[1] != "plain" and data[:3] in ORIGINAL:
                part, data = ORIGINAL[data[:3]], data[3:]
            rows.append((*document, part, position, data, *about, None, None))
        yield _batch(rows, PARTS)
    if document is not None:
        yield _batch([end()], PARTS)


def _digest_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces in the text's own order -> one row per document with both digests."""
    digest = hashlib.sha256()
    for batch in batches:
        rows = []
        for doc_id, _, part, _, data, *about, copies, output in zip(*(c.to_pylist() for c in batch.columns)):
            digest.update(data)
            if part == 3:
                rows += [(doc_id, *about, output, digest.hexdigest())] * copies
                digest = hashlib.sha256()
        yield _batch(rows, DIGESTS)


def digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of each output of ``rearrange`` and of the text restored from it, one row per input row.

    The second sort needs no shuffle, as the pieces of a document stay in their partition.
    """
    parts = pieces.mapInArrow(_digest_output, PARTS)
    return parts.sortWithinPartitions("doc_id", "text_hash", "part", "position").mapInArrow(_digest_restored, DIGESTS)
