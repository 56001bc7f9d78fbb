"""Best-fit packing of all documents at once, in bulk-synchronous steps.

Documents become pieces of at most ``capacity`` tokens. Pieces are taken from
long to short. In each step all pieces of one length meet all gaps, sorted by
size: they fill the smallest gaps that are large enough (the successor of
their length), the gaps shrink, and the step repeats until no piece of that
length is left. Where several pieces want the same gap, rank decides: the
piece ranked i among those of its length takes the i-th place.

Pieces of one length are interchangeable, and so are gaps of one size. The
sweep therefore needs only the number of pieces per length, at most
``capacity`` numbers whatever the corpus, and gives ranges: "ranks r to r+n of
length L go to sequences s to s+n at offset o". Ranking the pieces and looking
up their places runs distributed, in one pass.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logtide.llm.common import stored, text_or_empty
from logtide.llm.tokens import END_OF_TEXT, load_encoding
from logtide.session import limit_batches

DOCS_PER_BATCH = 500  # held at a time as text, ids and pieces
PIECES = "key bigint, row bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PIECES_WITH_IDS = PIECES + ", ids binary"


def piece_starts(length: int, capacity: int) -> list[int]:
    """Where the pieces of a document start; only the first may be shorter than the capacity."""
    first = length % capacity or min(length, capacity)
    return [0, *range(first, length, capacity)]


def cut_pieces(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text",
               capacity: int = 1024, with_ids: bool = False) -> DataFrame:
    """Encode documents, end each with id 2, and cut those longer than the capacity.

    One row per piece, with the CRC-32 of its ids as little-endian unsigned
    32-bit numbers, and on request the ids in that form.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        for batch in (whole.slice(at, DOCS_PER_BATCH) for whole in batches for at in range(0, whole.num_rows, DOCS_PER_BATCH)):
            rows = []
            for doc, row, value in zip(*batch.columns):
                ids = np.array([*encoding.encode_ordinary(value.as_py()), END_OF_TEXT], "<u4")
                starts = piece_starts(len(ids), capacity)
                for i, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    held = ids[start:end].tobytes()
                    rows.append((doc.as_py(), row.as_py(), i, start, end - start, zlib.crc32(held), held))
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["key", "row", "piece", "start", "length", "ids_crc32", "ids"]
            keep = 6 + with_ids
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns[:keep], kinds)], names[:keep])

    limit_batches(docs.sparkSession)
    texts = docs.select(F.col(key).cast("bigint").alias("key"), F.monotonically_increasing_id().alias("row"),
                        text_or_empty(text).alias("text"))
    return texts.mapInArrow(run, PIECES_WITH_IDS if with_ids else PIECES)


def sweep(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: (length, first rank, number, first sequence, offset).

    counts: number of pieces of each length. Sequences are numbered from 0.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size -> ranges of sequences
    sizes: list[int] = []  # sizes that have gaps, ascending
    opened, places = 0, []

    def release(size: int, first: int, number: int) -> None:
        if size:
            if not gaps[size]:
                insort(sizes, size)
            gaps[size].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            size = sizes[at] if at < len(sizes) else capacity
            each = min(size // length, left)  # pieces that one gap takes
            wanted = left // each
            if at < len(sizes):
                first, number = gaps[size].pop()
                if number > wanted:
                    gaps[size].append((first + wanted, number - wanted))
                    number = wanted
                if not gaps[size]:
                    sizes.pop(at)
            else:
                first, number = opened, wanted
                opened += wanted
            for i in range(each):
                places.append((length, rank, number, first, capacity - size + i * length))
                rank += number
            left -= each * number
            release(size - each * length, first, number)
    return places


def _look_up(places: list[tuple[int, int, int, int, int]]):
    """(length, rank) -> (sequence_id, offset), by binary search in the sorted ranges."""
    table = np.array(sorted(places), np.int64).reshape(-1, 5)
    bounds = (table[:, 0] << 48) + table[:, 1]

    def run(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        at = np.searchsorted(bounds, (length << 48) + rank, "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(table[at, 3] + rank - table[at, 1]), pa.array(table[at, 4])], ["sequence_id", "offset"])

    return F.arrow_udf(run, StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())]))


def _ranked(pieces: DataFrame, per_bin: int = 50_000) -> DataFrame:
    """Number the pieces of each length from 0, without gathering a length in one task.

    Pieces are dealt to bins by a hash of the document; each bin numbers its
    own, and starts where the bins before it end.
    """
    bins = max(1, -(-pieces.count() // per_bin))
    dealt = pieces.withColumn("bin", F.pmod(F.xxhash64("row", "piece"), F.lit(bins)))
    before = Window.partitionBy("length").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("length", "bin").agg(F.count("*").alias("n"))
              .select("length", "bin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("length", "bin").orderBy("row", "piece")
    return (dealt.withColumn("rank", F.row_number().over(within) - 1)
            .join(starts, ["length", "bin"])
            .withColumn("rank", F.col("rank") + F.col("before")).drop("bin", "before"))


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give each piece of ``cut_pieces`` its sequence_id and its offset there.

    Each sequence is filled from 0 without gaps. Ties in length are broken by
    row and piece, so repeated documents are packed like any other. Without
    pieces the result is empty.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    place = _look_up(sweep(counts, capacity))(F.col("length"), F.col("rank"))
    return _ranked(pieces).withColumn("_place", place).select(
        *pieces.columns, F.col("_place.sequence_id"), F.col("_place.offset"))


def pack_documents(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text",
                   capacity: int = 1024, with_ids: bool = False) -> DataFrame:
    """Pack whole documents: one row per piece, with its document, place and checksum.

    A null text is empty and has the closing id only; null keys stay null.
    Repeated rows are packed once each. Other columns of the input are not
    looked at.
    """
    pieces = stored(cut_pieces(docs, ranks, key, text, capacity, with_ids), "pieces")
    packed = pack(pieces, capacity).withColumnRenamed("key", key)
    return packed.drop("row")
