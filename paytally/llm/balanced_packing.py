"""Packing of documents into training windows of nearly equal length.

Karmarkar-Karp differencing: every piece starts as a partition of its own, and the two partitions
with the largest imbalances are merged, the fullest windows of one with the emptiest of the other,
until one partition is left.  If a window exceeds the capacity, the window count rises by one.

Each Spark task packs the documents of its own input in groups of bounded size, so nothing is
shuffled and the work grows with the input alone.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from paytally.llm.tokens import encoded, groups


def difference(sizes: Sequence[int], windows: int) -> list[list[int]]:
    """Deal pieces into ``windows`` lists with nearly equal sums of ``sizes``.

    A partition is kept as its filled windows only, fullest first, each as (sum, pieces).
    """
    heap = [(-size, i, [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    count = len(heap)
    while len(heap) > 1:
        _, _, one = heapq.heappop(heap)
        _, _, two = heapq.heappop(heap)
        free = windows - len(two)  # this many windows of ``one`` meet an empty one
        if len(one) <= free:
            merged = one + two
        else:
            shared = len(one) - free
            merged = one[:free] + two[: len(two) - shared]
            merged += [(a[0] + b[0], (a[1], b[1])) for a, b in zip(one[free:], reversed(two[len(two) - shared :]))]
        merged.sort(key=_size, reverse=True)
        least = merged[-1][0] if len(merged) == windows else 0
        count += 1
        heapq.heappush(heap, (least - merged[0][0], count, merged))
    out = []
    for _, tree in heap[0][2] if heap else []:
        pieces, open_nodes = [], [tree]
        while open_nodes:
            node = open_nodes.pop()
            if isinstance(node, tuple):
                open_nodes += node
            else:
                pieces.append(node)
        out.append(pieces)
    return out


def _size(window: tuple) -> int:
    return window[0]


def pack_balanced(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Deal pieces of at most ``capacity`` into as few nearly equal windows as differencing finds."""
    windows = -(-sum(sizes) // capacity)
    while True:
        dealt = difference(sizes, windows)
        if all(sum(sizes[i] for i in window) <= capacity for window in dealt):
            return dealt
        windows += 1


def _rows(vocabulary: str, capacity: int, end_id: int, longest_piece: int, group_windows: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        for doc_ids, ids in groups(encoded(batches, vocabulary, end_id), capacity * group_windows):
            pieces, placed = [], []
            for i, own in enumerate(ids):
                at = len(own) // capacity * capacity
                for start in range(0, at, capacity):
                    placed.append((i, start, capacity, sequence, 0))
                    sequence += 1
                rest = len(own) - at
                parts = -(-rest // longest_piece)
                for p in range(parts):
                    start, end = at + rest * p // parts, at + rest * (p + 1) // parts
                    pieces.append((i, start, end - start))
            for window in pack_balanced([p[2] for p in pieces], capacity):
                offset = 0
                for i, start, length in (pieces[p] for p in sorted(window)):
                    placed.append((i, start, length, sequence, offset))
                    offset += length
                sequence += 1
            doc, start, length, sequences, offset = (np.array(c, np.int64) for c in zip(*placed))
            yield pa.record_batch(
                {
                    "doc_id": pa.array([doc_ids[i] for i in doc.tolist()], pa.int64()),
                    "start": start,
                    "length": length,
                    "ids": pa.array([ids[i][s : s + n].astype("<u4").tobytes() for i, s, n, _, _ in placed], pa.binary()),
                    "doc_tokens": np.array([len(own) for own in ids], np.int64)[doc],
                    "sequence_id": sequences,
                    "offset": offset,
                }
            )

    return rows


def balanced_sequences(
    documents: DataFrame,
    vocabulary: str,
    capacity: int = 2048,
    end_id: int = 1,
    longest_piece: int = 512,
    group_windows: int = 256,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    ``vocabulary`` is the path of a tokenizer file that every executor can open.  A document's ids
    are followed by ``end_id``.  Stretches of full ``capacity`` become sequences of their own; the
    rest is cut into pieces of at most ``longest_piece`` and dealt into nearly equal windows.

    Returns a row per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` (the
    place in the sequence, without gaps).  Each id lies in exactly one piece.

    A null or empty text is its ``end_id`` alone.  Repeated rows are packed once each.  Other
    columns are ignored.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _rows(vocabulary, capacity, end_id, longest_piece, group_windows),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
