"""Write documents as packed rows of token ids, ready for training.

Each task packs its own documents, a bounded number of tokens at a time, by
best-fit decreasing: longest piece first, into the open row with the least
room that still takes it. A segment tree over room sizes finds that row in
logarithmic time. Documents longer than a row are split; nothing is lost, and
the pieces say where they belong.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.common import text_or_empty
from logtide.llm.tokens import END_OF_TEXT, load_encoding

ROWS = ("row_id bigint, ids binary, segment_ends array<int>, positions binary, "
        "doc_ids array<bigint>, doc_starts array<bigint>")
SHARD_TOKENS = 8_000_000


class RoomTree:
    """Which room sizes have open rows: finds the smallest one that is large enough."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)  # rows with room, below each node

    def add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def least(self, room: int) -> int | None:
        """The smallest size of at least ``room`` with an open row."""
        node = room + self.leaves
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of the pieces in each row, none longer than the capacity in total."""
    tree, rooms, rows = RoomTree(capacity), [[] for _ in range(capacity + 1)], []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room = tree.least(lengths[piece])
        if room is None:
            room, row = capacity, len(rows)
            rows.append([])
        else:
            row = rooms[room].pop()
            tree.add(room, -1)
        rows[row].append(piece)
        if left := room - lengths[piece]:
            rooms[left].append(row)
            tree.add(left, 1)
    return rows


def _rows(pieces: list[tuple[int | None, int, np.ndarray]], capacity: int, first: int) -> pa.RecordBatch:
    """The packed rows of some pieces, each (document, start there, ids)."""
    columns = [[] for _ in range(6)]
    for number, members in enumerate(best_fit([len(p[2]) for p in pieces], capacity)):
        held = [pieces[i] for i in members]
        ends = np.cumsum([len(p[2]) for p in held])
        ids, positions = np.zeros(capacity, "<u2"), np.zeros(capacity, "<u2")
        ids[: ends[-1]] = np.concatenate([p[2] for p in held])
        positions[: ends[-1]] = np.concatenate([np.arange(len(p[2])) for p in held])
        for column, value in zip(columns, (first + number, ids.tobytes(), ends.tolist(), positions.tobytes(),
                                           [p[0] for p in held], [p[1] for p in held])):
            column.append(value)
    kinds = [pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["row_id", "ids", "segment_ends", "positions", "doc_ids", "doc_starts"])


def packed_rows(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text", capacity: int = 1024) -> DataFrame:
    """Rows of ``capacity`` token ids, filled with whole documents or their pieces.

    ids and positions are little-endian unsigned 16-bit numbers, zero after the
    last segment; positions restart at 0 in each segment, and segment_ends are
    the cumulative lengths. doc_ids and doc_starts give each segment's document
    and its first token there. Each document ends with id 2. A null text is
    an empty document, a null key stays null, and repeated rows are each
    written. An empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        if encoding.n_vocab > 1 << 16:
            raise ValueError("the ids do not fit in 16 bits")
        first, pieces, held = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            for doc, value in zip(*batch.columns):
                ids = np.array([*encoding.encode_ordinary(value.as_py()), END_OF_TEXT], "<u2")
                pieces += [(doc.as_py(), at, ids[at: at + capacity]) for at in range(0, len(ids), capacity)]
                held += len(ids)
                if held >= SHARD_TOKENS:
                    yield (rows := _rows(pieces, capacity, first))
                    first, pieces, held = first + rows.num_rows, [], 0
        if pieces:
            yield _rows(pieces, capacity, first)

    return docs.select(F.col(key).cast("bigint").alias("key"), text_or_empty(text).alias("text")).mapInArrow(run, ROWS)
