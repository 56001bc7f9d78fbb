"""Remove byte strings that another document, with a smaller id, already has.

Every string of ``least`` bytes is filed under an anchor: the k-gram within it
whose hash is smallest. Equal strings have equal anchors, so occurrences of a
string meet under one anchor, and an anchor that only one document has needs no
further look. Neighbouring strings mostly share their anchor and travel
together as one segment of text.

Under an anchor, a segment that a smaller document has whole is repeated
whole, which its checksum tells. Where segments differ, a string they share
reaches far to the left or to the right of the anchor, so the k-grams at half
the distance on that side are equal too. Texts of segments for which this holds are fetched
and compared by a Burrows-Wheeler transform. Extending all intervals of the transform backward by one
character at a time, breadth first, gives the common prefix of neighbouring
suffixes in order of its length; it stops at ``least``. Suffixes not separated by
then start with the same string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from logtide.llm.common import utf8

GRAM = 16
DOCS_PER_BATCH = 200
BLOCK_BYTES = 1 << 18  # small enough for the arrays of a block to stay in the processor's cache
TEXT_BITS = 16
PLACE_BITS = 16
SIDE_BITS = 12  # kept of the hash of the k-gram on either side of an anchor, below the anchor's own
BASE = 0x9E3779B97F4A7C15
SEPARATOR = b"\xff"  # never occurs in UTF-8


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as a number, the first one highest; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(15, np.uint8)])
    out = np.empty(len(data) + 8, np.uint64)
    for i in range(8):
        part = padded[i: i + (len(padded) - i) // 8 * 8].view(">u8")
        out[i::8][: len(part)] = part[: len(out[i::8])]
    return out[: len(data)]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def anchors(texts: list[bytes], least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per text with strings that long: its index, and for its segments the anchors, first strings, string counts and checksums."""
    long = [i for i, t in enumerate(texts) if len(t) >= least]
    if not long:
        return
    data = np.frombuffer(b"".join(texts[i] for i in long), np.uint8)
    word = _words(data)
    second = np.concatenate([word[8:], np.zeros(8, np.uint64)])
    mixed = (word * np.uint64(0x9E3779B97F4A7C15)) ^ (second * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(7))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    longest = max(len(texts[i]) for i in long)
    power, inverse = _powers(BASE, longest), _powers(pow(BASE, -1, 1 << 64), longest)
    end = 0
    for i in long:
        start, end = end, end + len(texts[i])
        own = mixed[start: end - GRAM + 1]
        # The position in the low bits makes the leftmost of equal hashes the smallest.
        low = (own & ~np.uint64(0xFFFFFFFF)) | np.arange(len(own), dtype=np.uint64)
        width, size = least - GRAM + 1, 1
        while 2 * size <= width:
            low, size = np.minimum(low[:-size], low[size:]), 2 * size
        if size < width:
            low = np.minimum(low[: len(low) - (width - size)], low[width - size:])
        at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        count = np.diff(np.append(first, len(at)))
        # A polynomial over the k-grams of the segment, taken as if it started at 0.
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own * power[: len(own)])])
        sums = (sums[first + count + least - GRAM] - sums[first]) * inverse[first]
        yield i, _with_sides(own, at[first], sums, (least - GRAM + 1) // 2), first, count, sums.view(np.int64)


def _with_sides(own: np.ndarray, at: np.ndarray, checksum: np.ndarray, step: int) -> np.ndarray:
    """The hashes of anchors, with those of the k-grams ``step`` before and after in the low bits.

    Where a text has no such k-gram, the segment's checksum stands in, which other segments hardly share.
    """
    low = np.uint64(64 - SIDE_BITS)
    before = np.where(at >= step, own[np.maximum(at - step, 0)], checksum) >> low
    after = np.where(at + step < len(own), own[np.minimum(at + step, len(own) - 1)], checksum) >> low
    high = own[at] >> np.uint64(2 * SIDE_BITS) << np.uint64(2 * SIDE_BITS)
    return (high | before << np.uint64(SIDE_BITS) | after).view(np.int64)


def _met(anchor: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Which segments have a side that another one under the same anchor has."""
    _, number, count = np.unique((anchor << SIDE_BITS) | side, return_inverse=True, return_counts=True)
    return count[number] > 1


def _anchor_rows(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, DOCS_PER_BATCH):
                batch = whole.slice(at, DOCS_PER_BATCH)
                texts, rows = batch.column(1).to_pylist(), batch.column(0).to_numpy()
                found = [(np.full(len(a), rows[i]), a, c, (s << PLACE_BITS) + n) for i, a, s, n, c in anchors(texts, least)]
                if found:
                    yield _segments(*map(np.concatenate, zip(*found)))
    return run


# place holds the first string and, in the low bits, the number of strings: few and similar bytes to shuffle.
SEGMENTS = "doc bigint, anchor bigint, checksum bigint, place bigint"
RANGES = "doc bigint, anchor bigint, range bigint"  # no anchor: a smaller document has the range whole


def _segments(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "anchor", "checksum", "place"])


def _sort_out(least: int):
    """Of segments sorted by anchor and document, those a smaller document has whole, and those to compare.

    To compare are the first ones of each text under an anchor, if another text
    there agrees on a side. Only first ones are held until the anchor ends, so a common anchor needs
    little memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            columns = [] if batch is None else [c.to_numpy() for c in batch.columns]
            if held is not None:
                columns = [np.concatenate(c) for c in zip(held, columns)] if columns else held
            if not columns or not len(columns[0]):
                continue
            order = np.lexsort((columns[0], columns[2], columns[1] >> 2 * SIDE_BITS))
            doc, sides, text, place = columns = [c[order] for c in columns]
            anchor = sides >> 2 * SIDE_BITS
            new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
            begins = np.flatnonzero(new_anchor | np.concatenate([[True], text[1:] != text[:-1]]))
            smallest = np.repeat(doc[begins], np.diff(np.append(begins, len(doc))))
            later = (doc >> TEXT_BITS) > (smallest >> TEXT_BITS)
            runs = np.append(np.flatnonzero(new_anchor), len(anchor))
            several = np.minimum.reduceat(text, runs[:-1]) != np.maximum.reduceat(text, runs[:-1])
            compare = ~later & np.repeat(several, np.diff(runs))
            if batch is None:
                held = None
            else:
                compare[runs[-2]:] = False
                held = [c[runs[-2]:][~later[runs[-2]:]] for c in columns]
            asked = np.flatnonzero(compare)
            side = (1 << SIDE_BITS) - 1
            compare[asked] = _met(anchor[asked], sides[asked] >> SIDE_BITS & side) | _met(anchor[asked], sides[asked] & side)
            found = later | compare
            first, whole = place[found] >> PLACE_BITS, later[found]
            last = first + (place[found] & ((1 << PLACE_BITS) - 1)) - 1 + least
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[found]), pa.array(anchor[found], mask=whole), pa.array((first << 32) + last)], ["doc", "anchor", "range"])
    return run


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by at least their first ``depth`` bytes."""
    key, size = _words(data), 8
    while True:
        order = np.argsort(key)
        if size >= depth:
            return order
        ordered = key[order]
        rank = np.empty(len(data), np.uint64)
        rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]])).astype(np.uint64)
        later = np.concatenate([rank[size:], np.zeros(min(size, len(data)), np.uint64)])[: len(data)]
        key, size = (rank << np.uint64(32)) | later, 2 * size


def common_strings(data: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and for each the number of its group: equal if the first ``least`` bytes are.

    One step extends every interval by the character before it. Two
    neighbours that start with the same character part one character later
    than the suffixes that follow that character do.
    """
    order = suffix_order(data, least)
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    follower = np.append(place, np.int32(-1))[np.minimum(order + 1, len(order))]  # inverse of stepping back in the transform
    parted = np.concatenate([[True], data[order[1:]] != data[order[:-1]]])
    open_ = np.flatnonzero(~parted)  # neighbours not yet known to differ
    left, right = follower[open_ - 1], follower[open_]
    for _ in range(least - 1):
        if not len(open_):
            break
        group = np.append(np.cumsum(parted, dtype=np.int32), np.int32(0))  # the end of the text is a group of its own
        differ = group[left] != group[right]
        parted[open_[differ]] = True
        open_, left, right = open_[~differ], left[~differ], right[~differ]
    return order, np.cumsum(parted)


def repeats_in_block(texts: list[bytes], docs: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of the texts that a text of a smaller document has: number of the text, start, end."""
    data = np.frombuffer(SEPARATOR.join(texts) + SEPARATOR, np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    ends = np.cumsum(lengths)
    text = np.repeat(np.arange(len(texts)), lengths)
    order, group = common_strings(data, least)
    whole = order + least < ends[text[order]]
    order, group = order[whole], group[whole]
    owner = docs[text[order]]
    begins = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    smallest = np.repeat(np.minimum.reduceat(owner, begins), np.diff(np.append(begins, len(group))))
    repeated = np.zeros(len(data) + 1, np.int8)
    repeated[order] = smallest < owner
    # No string starts in the last bytes of a text, so runs of starts stay within one.
    edges = np.flatnonzero(np.diff(repeated, prepend=0))
    number = text[edges[::2]]
    begin = (ends - lengths)[number]
    return number, edges[::2] - begin, edges[1::2] - 1 + least - begin


def _compare(least: int):
    """Segments sorted by anchor -> byte ranges that smaller documents have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[tuple[int, int, bytes]] = []

        def compared() -> pa.RecordBatch:
            docs, starts = (np.array([segment[i] for segment in block], np.int64) for i in (0, 1))
            found = repeats_in_block([text for _, _, text in block], docs >> TEXT_BITS, least) if block else [docs] * 3
            number, first, last = found
            block.clear()
            ranges = ((starts[number] + first) << 32) + starts[number] + last
            return pa.RecordBatch.from_arrays([pa.array(docs[number]), pa.array(ranges)], ["doc", "range"])

        current, size = None, 0
        for batch in batches:
            for anchor, *segment in zip(*[c.to_pylist() for c in batch.columns]):
                if anchor != current and size > BLOCK_BYTES:
                    yield compared()
                    size = 0
                current = anchor
                block.append(segment)
                size += len(segment[2])
        yield compared()
    return run


def _ends(number: int) -> tuple[int, int]:
    """A range from its number, which holds the first byte above the end."""
    return number >> 32, number & 0xFFFFFFFF


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed, as they are shuffled whole."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([pack(t.as_py()) for t in batch.column(1)], pa.binary())], ["doc", "text"])


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of the wanted segments."""
    kinds, unpack = [pa.int64(), pa.int64(), pa.int32(), pa.binary()], zstandard.ZstdDecompressor().decompress
    for batch in batches:
        out = []
        for doc, packed, held, ranges in zip(*[c.to_pylist() for c in batch.columns]):
            text = unpack(packed)
            for anchor, (first, last) in zip(held, map(_ends, ranges)):
                out.append((anchor, doc, first, text[first:last]))
        columns = list(zip(*out)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "doc", "first", "text"])


KEPT = StructType([StructField("n_bytes", LongType()), StructField("n_removed", LongType()), StructField("n_spans", LongType()),
                   StructField("kept_sha256", StringType())])


def _keep(texts: pa.Array, whole: pa.Array, parts: pa.Array) -> pa.Array:
    """Each text less its repeated ranges: sizes, number of maximal runs removed, and checksum of what is left."""
    out, unpack = [], zstandard.ZstdDecompressor().decompress
    for packed, *ranges in zip(texts.to_pylist(), whole.to_pylist(), parts.to_pylist()):
        text, kept, at, spans = unpack(packed), [], 0, 0
        for first, last in map(_ends, sorted(n for r in ranges for n in r or ())):
            if first > at or not spans:
                kept.append(text[at:first])
                spans += 1
            at = max(at, last)
        kept = b"".join([*kept, text[at:]])
        out.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    columns = list(zip(*out)) or [()] * 4
    return pa.StructArray.from_arrays(
        [pa.array(c, pa.int64()) for c in columns[:3]] + [pa.array(columns[3], pa.string())], KEPT.names)


def repeated_ranges(texts: DataFrame, packed: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(doc, text), and the same compressed -> (doc, found) and (doc, parts).

    found are the segments that smaller documents have whole, and those that
    had to be compared; parts are the repeated ranges within the latter.
    """
    anchor = F.shiftright("anchor", 2 * SIDE_BITS)
    segments = texts.mapInArrow(_anchor_rows(least), SEGMENTS).repartition(anchor).sortWithinPartitions(anchor, "doc")
    # One column for both uses, so that they share the shuffle and what comes before it.
    found = segments.mapInArrow(_sort_out(least), RANGES).select(F.coalesce("doc", F.lit(0)).alias("doc"), "anchor", "range").groupBy(
        "doc").agg(F.collect_list(F.struct("anchor", "range")).alias("found"))
    unlike = F.filter("found", lambda s: s["anchor"].isNotNull())
    compared = packed.join(found, "doc").withColumn("unlike", unlike).where(F.size("unlike") > 0).select(
        "doc", "text", F.col("unlike.anchor").alias("anchors"), F.col("unlike.range").alias("ranges")).mapInArrow(
        _cut_segments, "anchor bigint, doc bigint, first int, text binary")
    parts = compared.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare(least), "doc bigint, range bigint")
    return found, parts.groupBy("doc").agg(F.collect_list("range").alias("parts"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 50) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept_sha256) after removing what smaller documents already have.

    A byte goes if a string of ``least`` bytes covers it that also starts in a
    document with a smaller key, whether or not it is removed there. A null
    text counts as empty; a null key sorts before all others. Keys must lie
    within 47 bits: below them, some bits of the text's hash keep rows apart that repeat a key
    with another text; larger ones raise an error. Repeated rows are one document and get the same result.
    """
    least_key = -(1 << (63 - TEXT_BITS))
    number = F.coalesce(F.col(key).cast("bigint"), F.lit(least_key))
    too_large = F.raise_error(F.concat(F.lit(f"{key} must lie within {63 - TEXT_BITS} bits: "), number))
    key_bits = F.shiftleft(F.when(number.between(least_key, -least_key - 1), number).otherwise(too_large), TEXT_BITS)
    doc = key_bits.bitwiseOR(F.xxhash64(utf8(text)).bitwiseAND(F.lit((1 << TEXT_BITS) - 1)))
    texts = docs.select(doc.alias("doc"), utf8(text).alias("text"))
    # Never null, so that both joins on it ask for the same shuffle of the texts, which then runs once.
    packed = texts.mapInArrow(_packed, "doc bigint, text binary").select(F.coalesce("doc", F.lit(0)).alias("doc"), "text")
    found, parts = repeated_ranges(texts, packed, least)
    whole = F.transform(F.filter("found", lambda s: s["anchor"].isNull()), lambda s: s["range"])
    kept = F.arrow_udf(_keep, KEPT)(F.col("text"), whole, F.col("parts"))
    back = F.shiftright("doc", TEXT_BITS)
    return (packed.join(found, "doc", "left").join(parts, "doc", "left").withColumn("kept", kept)
            .select(F.when(back != least_key, back).alias(key), "kept.*"))
