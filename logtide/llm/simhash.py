"""Near-duplicate documents by SimHash, with pivot distance tables.

A fingerprint holds, for each of 64 bits, whether most shingle hashes of the
text have the bit set. Two texts are linked if their fingerprints differ in
few bits.

Pairs are found among distinct fingerprints only, so exact copies cost nothing.
The 64 bits are cut into blocks; with at most ``bits`` differences, two of
``bits + 2`` blocks agree whole, and fingerprints meet on those. Every
fingerprint also carries its Hamming distances to fixed reference
fingerprints, the pivots. By the triangle inequality two fingerprints within
``bits`` of each other have distances within ``bits`` to every pivot. This is
used twice: the distance to the first pivot splits groups that share blocks
into narrow cells, and the largest difference over all pivots discards pairs
before their bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from logtide.llm.common import stored, utf8
from logtide.llm.links import components
from logtide.session import limit_batches

SEED = 42
N_PIVOTS = 16
PIVOTS = np.array([xxhash.xxh64_intdigest(f"pivot {i}".encode()) for i in range(N_PIVOTS)], np.uint64)


def fingerprint(text: bytes, words_per_shingle: int = 3) -> int:
    """SimHash of a text in UTF-8, as an unsigned 64-bit number; 0 without words."""
    words = text.lower().split()  # on bytes, lower() changes A-Z only
    if not words:
        return 0
    joined = b" ".join(words)
    k = min(words_per_shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - k + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends[k - 1:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i: i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > len(hashes)).tolist())


def _fingerprints(words_per_shingle: int):
    def run(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py(), words_per_shingle) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))
    return F.arrow_udf(run, LongType()).asNondeterministic()


def _linked(prints: np.ndarray, bits: int) -> Iterator[tuple[int, int]]:
    """Spanning links of one cell: each fingerprint appears once, beside one it is near to."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    left = np.arange(len(prints))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.abs(table[left] - table[at]).max(1) <= bits
            near[near] = np.bitwise_count(prints[left[near]] ^ prints[at]) <= bits
            for other in left[near].tolist():
                yield at, other
                reached.append(other)
            left = left[~near]


def _link_cells(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for cell in batch.column(0):
                prints = cell.values.to_numpy(zero_copy_only=False).view(np.uint64)
                signed = prints.view(np.int64)
                for i, j in _linked(prints, bits):
                    a.append(signed[i])
                    b.append(signed[j])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return run


def near_links(prints: DataFrame, bits: int) -> DataFrame:
    """Distinct fingerprints in column ``fp`` -> links (a, b) that connect all within ``bits`` of each other."""
    n = bits + 2
    edges = [round(64 * i / n) for i in range(n + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >= 1 << 63 else m
    pairs = [signed(masks[i] | masks[j]) for i, j in combinations(range(n), 2)]
    # Distances that differ by at most ``bits`` fall in the same cell or in neighbouring ones.
    distance = F.bit_count(F.col("fp").bitwiseXOR(F.lit(int(PIVOTS[:1].view(np.int64)[0]))))
    cell = F.floor(distance / (bits + 1)).cast("int")
    keys = F.array(*[F.struct(F.lit(i).alias("blocks"), F.col("fp").bitwiseAND(F.lit(m)).alias("value"),
                              (cell + step).alias("cell"))
                     for i, m in enumerate(pairs) for step in (0, 1)])
    cells = (
        prints.select("fp", F.explode(keys).alias("key"))
        .groupBy("key").agg(F.collect_list("fp").alias("fps"))
        .where(F.size("fps") > 1).select("fps"))
    return cells.mapInArrow(_link_cells(bits), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    words_per_shingle: int = 3, bits: int = 2) -> DataFrame:
    """(key, fp, component): the fingerprint of each row and the smallest key of its group.

    Rows are in one group if a chain of fingerprints, each within ``bits`` of
    the next, connects them. A null text counts as empty; texts without words
    have fingerprint 0 and are linked like any other. Repeated rows each come
    back. Rows with a null key join their group but never name it, so a group
    of null keys only has a null component.
    """
    limit_batches(docs.sparkSession)
    prints = docs.select(F.col(key).alias("key"), _fingerprints(words_per_shingle)(utf8(text)).alias("fp"))
    prints = stored(prints, "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("key").alias("first"))
    roots = components(near_links(distinct.select("fp"), bits)).withColumnRenamed("node", "fp")
    grouped = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = grouped.join(grouped.groupBy("root").agg(F.min("first").alias("component")), "root").select("fp", "component")
    return prints.join(named, "fp").select(F.col("key").alias(key), "fp", "component")
