"""Byte-level BPE with Spark's higher-order functions.

Encoding a word starts with a cut after every byte. A fold over the places
where the word has a token of the vocabulary, by rising rank, removes the cut
inside each place that consists of two tokens at that moment: that is the
merge. What lies between the cuts that remain are the tokens. The cuts are the
bits of one number, so a step costs little.

This needs a vocabulary in which merges only ever lead to higher ranks, as
training gives it, and a word that fits the number. For other vocabularies and
longer words, the fold is over an array of byte tokens, and merges in each
step the adjacent pair with the lowest rank, until no pair has one. The ranks
are a literal in the query: an array of small buckets, indexed by the pair, so
that a lookup reads a few entries and not the whole vocabulary.

A word is encoded once however often it occurs. Within a task, words come
before the documents that first use them: one step replaces documents by
references to distinct words, the fold encodes those words, and a last step
puts the documents back together. The corpus is never shuffled. Decoding
looks up the bytes of each id and concatenates them.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.common import text_or_empty
from logtide.llm.tokens import load_ranks

# The split pattern of the rank files with letters first, which most words begin with. No text fits two of the
# alternatives that changed places, so the words are the same.
WORD = r""" ?\p{L}++|'(?:[stmd]|re|ve|ll)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
BUCKETS = 65_521
NO_RANK = (1 << 31) - 1
KNOWN_WORDS = 1_000_000  # distinct words a task remembers before it starts afresh
DOCS_PER_BATCH = 500
WORDS_PER_BATCH = 10_000
TOKEN_BITS = 20
LONGEST = 62  # bytes of a word whose cuts fit a bigint
PLACE = pa.struct([("ends", pa.int64()), ("span", pa.int64()), ("token", pa.int64())])
ROWS = pa.schema([("fresh", pa.bool_()), ("places", pa.list_(PLACE)), ("units", pa.list_(pa.int32())),
                  ("key", pa.int64()), ("words", pa.list_(pa.int32()))])
ROWS_DDL = "fresh boolean, places array<struct<ends bigint, span bigint, token bigint>>, units array<int>, key bigint, words array<int>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind a value once for use at several places in a nested function."""
    return F.transform(F.array(value), body)[0]


def _literal(value: list, kind: str) -> Column:
    """A nested constant; the optimizer reads it once, when it plans the query."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), kind)


def rank_map(ranks: dict[bytes, int]) -> Column:
    """For each pair of tokens that join to a token, the rank of that token.

    A pair (a, b) is the number (a + 1) * 65536 + b, larger than any rank. Its
    bucket has NO_RANK first, then each pair followed by its rank, so the
    entry after the position of a pair is its rank, and after no position, NO_RANK.
    """
    buckets: list[list[int]] = [[NO_RANK] for _ in range(BUCKETS)]
    for token, rank in ranks.items():
        for i in range(1, len(token)):
            a, b = ranks.get(token[:i]), ranks.get(token[i:])
            if a is not None and b is not None:
                pair = (a + 1) * 65536 + b
                buckets[pair % BUCKETS] += [pair, rank]
    return _literal(buckets, "array<array<bigint>>")


def merge_word(units: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of a word given as its byte values: merges by rank until none is left."""
    single = F.array(*[F.lit(ranks[bytes([b])]).cast("bigint") for b in range(256)])
    ids = F.transform(units, lambda b: F.get(single, b))
    # Bound outside the fold, so that the query holds the map once.
    return _let(rank_map(ranks), lambda table: _let(ids, lambda tokens: _fold(tokens, table)))


def _fold(tokens: Column, table: Column) -> Column:
    """Each element of the state is rank << TOKEN_BITS | left token, by position; the last has no pair, so no rank."""
    free = NO_RANK << TOKEN_BITS
    token = lambda entry: entry.bitwiseAND(F.lit((1 << TOKEN_BITS) - 1))

    def entry(a: Column, b: Column) -> Column:
        pair = (a + 1) * 65536 + b
        bucket = F.get(table, (pair % BUCKETS).cast("int"))
        return F.shiftleft(F.get(bucket, F.array_position(bucket, pair).cast("int")), TOKEN_BITS) + a

    def step(state: Column, _: Column) -> Column:
        lowest = F.array_min(state)
        # The leftmost of equal ranks, whatever its left token.
        at = F.array_position(F.transform(state, lambda e: F.shiftright(e, TOKEN_BITS)), F.shiftright(lowest, TOKEN_BITS))
        return F.when(lowest >= free, state).otherwise(_let(at.cast("int"), lambda at: merge(state, at)))

    def merge(state: Column, at: Column) -> Column:
        new = F.shiftright(F.get(state, at - 1), TOKEN_BITS)
        after = F.get(state, at + 1)
        joined = F.when(after.isNull(), new + free).otherwise(entry(new, token(after)))
        before = F.when(at > 1, F.array(entry(token(F.get(state, at - 2)), new))).otherwise(F.array().cast("array<bigint>"))
        return F.concat(F.slice(state, F.lit(1), F.greatest(at - 2, F.lit(0))), before, F.array(joined),
                        F.slice(state, at + 2, F.size(state)))

    start = F.zip_with(tokens, F.slice(tokens, 2, F.size(tokens)), lambda a, b: F.when(b.isNull(), a + free).otherwise(entry(a, b)))
    folded = F.aggregate(F.sequence(F.lit(1), F.size(tokens)), start, step)
    return F.transform(folded, lambda e: token(e).cast("int"))


def merge_places(places: Column) -> Column:
    """Token ids of a word given by the places of its tokens, by rising rank.

    A place has the bits of the cuts at its ends, the bits of its whole span,
    and its start << TOKEN_BITS | token.
    """
    # Cuts of the span that differ from a whole token's: one, if two tokens fill it.
    others = lambda cuts, place: cuts.bitwiseXOR(place["ends"]).bitwiseAND(place["span"])
    # If the one is a missing cut at an end, there is none inside, and nothing changes.
    merge = lambda cuts, place: F.when(
        F.bit_count(others(cuts, place)) == 1, cuts.bitwiseAND(F.bitwise_not(others(cuts, place)))).otherwise(cuts)
    tokens = lambda cuts: F.filter(places, lambda place: others(cuts, place) == 0)["token"]
    merged = F.aggregate(places, F.lit((1 << 63) - 1), merge)
    return F.transform(F.array_sort(_let(merged, tokens)), lambda t: t.bitwiseAND(F.lit((1 << TOKEN_BITS) - 1)).cast("int"))


def ranks_rise(ranks: dict[bytes, int]) -> bool:
    """Whether merging the places of tokens by rising rank, each once, makes every token from its bytes.

    Then no merge can lead to a pair of lower rank, in any word: the token
    made of that pair would have been complete before.
    """
    for token in ranks:
        size = len(token)
        places = sorted((ranks[token[i:j]], i, j) for i in range(size) for j in range(i + 2, size + 1) if token[i:j] in ranks)
        cuts = set(range(size + 1))
        for _, i, j in places:
            if i in cuts and j in cuts and len(inside := cuts.intersection(range(i + 1, j))) == 1:
                cuts -= inside
        if len(cuts) > 2:
            return False
    return True


def joined_bytes(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for."""
    tokens = sorted(ranks, key=ranks.get)
    pieces = _literal([base64.b64encode(t).decode() for t in tokens], "array<binary>")
    return F.aggregate(ids, F.lit(b""), lambda done, i: F.concat(done, F.get(pieces, i.cast("int"))))


def search_tree(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """All beginnings of tokens as numbered nodes, from 1; 0 is the empty one.

    Returns parent * 256 + last byte of nodes 1, 2, ..., and the rank of nodes 0, 1, ..., -1 for those that are no token.
    """
    nodes = {b"": 0}
    for token in ranks:
        for end in range(1, len(token) + 1):
            nodes.setdefault(token[:end], len(nodes))
    steps = [nodes[start[:-1]] * 256 + start[-1] for start in islice(nodes, 1, None)]
    return np.array(steps, np.int64), np.array([ranks.get(start, -1) for start in nodes], np.int64)


def token_places(words: list[bytes], steps: pd.Index, ranks: np.ndarray) -> pa.ListArray:
    """For each word of at most LONGEST bytes, all places where it has a token, by rank, then start."""
    text, sizes = np.frombuffer(b"".join(words), np.uint8), np.fromiter(map(len, words), np.int64, len(words))
    word = np.repeat(np.arange(len(words)), sizes)
    end = np.cumsum(sizes)[word]
    start = end - sizes[word]
    at, node, size, found = np.arange(len(text)), np.zeros(len(text), np.int64), 0, [np.zeros(0, np.int64)]
    while len(at):  # all places at once, a byte longer each time
        node = steps.get_indexer(node * 256 + text[at + size]) + 1
        size += 1
        is_token = ranks[node] >= 0
        first = at[is_token]
        found.append(word[first] << 32 | ranks[node[is_token]] << 12 | (first - start[first]) << 6 | size)
        longer = (node > 0) & (at + size < end[at])
        at, node = at[longer], node[longer]
    places = np.sort(np.concatenate(found))
    start, size, one = places >> 6 & 63, places & 63, np.int64(1)
    fields = [one << start | one << start + size, ((one << size + 1) - 1) << start, start << TOKEN_BITS | places >> 12 & (1 << 20) - 1]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(places >> 32, minlength=len(words)))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(PLACE)))


def _rows(n: int, **columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in ROWS], schema=ROWS)


def _refer(batches: Iterator[pa.RecordBatch], tree: tuple[np.ndarray, np.ndarray], longest: int) -> Iterator[pa.RecordBatch]:
    """Documents -> their distinct words, then the documents as references to these.

    Words of up to ``longest`` bytes are given as the places of their tokens, others as bytes.
    """
    split, known, steps = regex.compile(WORD).findall, {}, pd.Index(tree[0])
    for whole in batches:
        for at in range(0, whole.num_rows, DOCS_PER_BATCH):
            batch = whole.slice(at, DOCS_PER_BATCH)
            if len(known) > KNOWN_WORDS:
                known = {}
                yield _rows(1, fresh=pa.array([True]))
            before = len(known)
            refers = [[known.setdefault(w, len(known)) for w in split(text.as_py())] for text in batch.column(1)]
            new = [w.encode() for w in islice(known, before, None)]
            for first in range(0, len(new), WORDS_PER_BATCH):
                words = new[first:first + WORDS_PER_BATCH]
                yield _rows(len(words), places=token_places([w if len(w) <= longest else b"" for w in words], steps, tree[1]),
                            units=pa.array([np.frombuffer(w, np.uint8) if len(w) > longest else None for w in words], ROWS.field("units").type))
            yield _rows(len(refers), key=batch.column(0), words=pa.array(refers, ROWS.field("words").type))


def _ends(sizes: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Offsets of documents within the joined values of their words, from the size of each word's values."""
    return pa.array(np.concatenate([[0], np.cumsum(sizes)])[bounds], pa.int32())


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encoded words and documents that refer to them -> whole documents."""
    none = pa.array([], pa.list_(pa.int32())), pa.array([], pa.binary())
    ids, decoded = none
    for whole in batches:
        is_fresh = whole.column("fresh").fill_null(False)
        whole = whole.append_column("is_doc", pc.invert(pc.or_(is_fresh, whole.column("word").is_valid())))
        fresh = np.flatnonzero(is_fresh)
        for first, end in pairwise([0, *fresh, whole.num_rows]):
            if first in fresh:
                ids, decoded = none
            part = whole.slice(first, end - first)
            if len(words := part.column("word").drop_null()):
                ids = pa.concat_arrays([ids, pc.struct_field(words, "ids").cast(ids.type)])
                decoded = pa.concat_arrays([decoded, pc.struct_field(words, "decoded")])
            docs = part.filter(part.column("is_doc"))
            for at in range(0, docs.num_rows, DOCS_PER_BATCH):
                some = docs.slice(at, DOCS_PER_BATCH)
                refers = some.column("words")
                bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(refers))])
                found, texts = ids.take(refers.flatten()), decoded.take(refers.flatten())
                text_ends = _ends(pc.binary_length(texts), bounds)
                yield pa.RecordBatch.from_arrays([
                    some.column("key"), pa.ListArray.from_arrays(_ends(pc.list_value_length(found), bounds), found.flatten()),
                    pa.Array.from_buffers(pa.binary(), len(some), [None, text_ends.buffers()[1], texts.buffers()[2]])],
                    ["key", "ids", "decoded"])


def encode_and_decode(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids, decoded): token ids of each whole text, and the bytes these decode to.

    Special tokens in a text are ordinary text. A null text counts as empty
    and has no ids. Repeated rows each come back, null keys stay null, and
    other columns are not looked at.
    """
    ranks = load_ranks(ranks_path)
    texts = docs.select(F.col(key).cast("bigint").alias("key"), text_or_empty(text).alias("text"))
    refer = partial(_refer, tree=search_tree(ranks), longest=LONGEST if ranks_rise(ranks) else 0)
    words = texts.mapInArrow(refer, ROWS_DDL)
    ids = F.when(F.col("units").isNotNull(), merge_word(F.col("units"), ranks)).otherwise(merge_places(F.col("places")))
    word = F.when(F.col("places").isNotNull(), _let(ids, lambda ids: F.struct(ids.alias("ids"), joined_bytes(ids, ranks).alias("decoded"))))
    # Empty lists, not nulls: after each row, Spark's Arrow writer goes through all nulls since the last list.
    refers = F.coalesce("words", F.array().cast("array<int>")).alias("words")
    return (words.select("fresh", "key", refers, word.alias("word"))
            .mapInArrow(_assemble, "key bigint, ids array<int>, decoded binary").withColumnRenamed("key", key))
