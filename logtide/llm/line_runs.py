"""Delete runs of lines that repeat earlier ones, over the whole corpus.

Every line with a word gets an identifier, and each document becomes a sequence
of them. Suffixes of these sequences are named by prefix doubling: the name of
the 2n lines from a position combines the names of the n lines there and n
lines on, so equal names mean equal lines. Grouping all positions by the name
of their next lines gives the intervals of the suffix array whose common
prefix is long enough; the members of an interval are the places where one
run stands.

A run counts once it has ``min_words`` words. Doubling stops there: a longer
repeated run is the union of the shortest such windows that start or end at one
of its lines, each of which also stands where the long run first stood, so
deleting windows deletes maximal runs. Windows by start alone would miss the
last lines of a run where these have fewer words together. In each interval the
first place, by document and line, stays, and the others go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructField, StructType

from logtide.llm.common import put_back, set_aside, text_or_empty, utf8
from logtide.session import limit_batches

WINDOWS = ArrayType(StructType([
    StructField("name", BinaryType()), StructField("line", IntegerType()), StructField("last", IntegerType())]))


def windows(text: bytes, min_words: int) -> list[dict]:
    """The shortest runs with enough words that start or end at each line: name, first and last line."""
    lines = [(i, line, n) for i, line in enumerate(text.split(b"\n")) if (n := len(line.split()))]
    digest = xxhash.xxh3_128_digest
    names = [[digest(line) for _, line, _ in lines]]
    words = np.cumsum([0] + [n for _, _, n in lines])
    ends = np.searchsorted(words, words[:-1] + min_words).tolist()  # one past the last line of the run
    starts = (np.searchsorted(words, words[1:] - min_words, "right") - 1).tolist()
    runs = {(at, end) for at, end in enumerate(ends) if end <= len(lines)}
    runs.update((at, end) for end, at in enumerate(starts, 1) if at >= 0)
    found = []
    for at, end in sorted(runs):
        level = (end - at).bit_length() - 1
        while len(names) <= level:
            half, step = names[-1], 1 << (len(names) - 1)
            names.append([digest(a + b) for a, b in zip(half, half[step:])])
        name = names[level][at]
        if end - at > 1 << level:  # two overlapping halves cover other lengths
            name = digest(name + names[level][end - (1 << level)] + (end - at).to_bytes(4, "little"))
        found.append({"name": name, "line": lines[at][0], "last": lines[end - 1][0]})
    return found


def _windows(min_words: int):
    def run(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("name", pa.binary()), ("line", pa.int32()), ("last", pa.int32())]))
        return pa.array([windows(t.as_py(), min_words) for t in texts], kind)
    return F.arrow_udf(run, WINDOWS)


def _without(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Texts less the lines of their cuts; blank lines right after a cut go with it."""
    out = []
    for text, runs in zip(texts.to_pylist(), cuts.to_pylist()):
        if runs and text is not None:
            gone = {i for r in runs for i in range(r["line"], r["last"] + 1)}
            kept, after = [], False
            for i, line in enumerate(text.split("\n")):
                after = i in gone or after and not line.strip()
                if not after:
                    kept.append(line)
            text = "\n".join(kept)
        out.append(text)
    return pa.array(out, pa.string())


def repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 10) -> DataFrame:
    """(key, digest, cuts): the line ranges to delete, for documents that have any."""
    limit_batches(docs.sparkSession)
    body = F.xxhash64(text_or_empty(text))
    places = docs.select(
        F.col(key).alias("key"), body.alias("digest"), F.explode(_windows(min_words)(utf8(text))).alias("w")
    ).select("w.name", F.struct("key", "digest", "w.line").alias("place"), "w.last")
    intervals = (places.groupBy("name").agg(F.min("place").alias("first"), F.count("*").alias("n"))
                 .where("n > 1").select("name", "first"))
    later = places.join(intervals, "name").where("place > first")
    return later.groupBy("place.key", "place.digest").agg(
        F.collect_set(F.struct("place.line", "last")).alias("cuts"))


def drop_repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 10) -> DataFrame:
    """The documents, with later copies of repeated line runs deleted from the text.

    Adds ``n_lines_removed``, or replaces it. All rows stay, also those left without text.
    Null texts stay null. Rows that repeat both key and text count as one
    document and get the same result; the order between documents is that of
    the key, null first. Other columns stay as they are.
    """
    cuts = repeated_runs(docs, key, text, min_words).select(
        F.col("key").alias("_key"), F.col("digest").alias("_digest"), F.col("cuts").alias("_cuts"))
    docs = docs.drop("n_lines_removed")
    marked = set_aside(docs, key, text).join(cuts, F.col(key).eqNullSafe(F.col("_key"))
                       & (F.xxhash64(text_or_empty(text)) == F.col("_digest")), "left")
    lines = lambda c: F.size(F.split(text_or_empty(c), "\n", -1))
    cleaned = F.arrow_udf(_without, StringType())(F.col(text), F.col("_cuts"))
    return (marked.withColumn("_cleaned", cleaned)
            .withColumn("n_lines_removed", F.when(F.col("_cuts").isNull(), 0).when(F.col("_cleaned") == "", lines(text))
                        .otherwise(lines(text) - lines("_cleaned")))
            .withColumn(text, F.when(F.col("_cuts").isNull(), F.col(text)).otherwise(F.col("_cleaned")))
            .select(*put_back(docs, key, text), "n_lines_removed"))
