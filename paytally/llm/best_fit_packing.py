"""Packing of token ids into matrix rows of fixed width by best-fit decreasing.

Pieces are placed from the longest to the shortest, each into the row with the least room that
still holds it.  A segment tree over room sizes finds that row in logarithmic time.  Documents
longer than a row are first split without loss.  Each Spark task packs its own input in groups of
bounded size, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from paytally.llm.tokens import encoded, groups


class RoomTree:
    """Counts rows by the room left in them; finds the least room of at least a given size."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def add(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += change
            node >>= 1

    def least(self, size: int) -> int | None:
        node = self.leaves + size
        if self.counts[node]:
            return size
        while node > 1:
            if not node & 1 and self.counts[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.counts[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None


def pack_best_fit(sizes: Sequence[int], width: int) -> list[list[int]]:
    """Deal pieces of at most ``width`` into rows by best-fit decreasing."""
    tree, rows, by_room = RoomTree(width), [], {}
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room = tree.least(sizes[i])
        if room is None:
            row, room = len(rows), width
            rows.append([])
        else:
            tree.add(room, -1)
            row = by_room[room].pop()
        rows[row].append(i)
        if left := room - sizes[i]:
            tree.add(left, 1)
            by_room.setdefault(left, []).append(row)
    return rows


_SEGMENT = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32())])


def _rows(vocabulary: str, width: int, end_id: int, pad_id: int, group_rows: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_id = TaskContext.get().partitionId() << 40
        for doc_ids, ids in groups(encoded(batches, vocabulary, end_id), width * group_rows):
            pieces = [(i, start, min(width, len(own) - start)) for i, own in enumerate(ids) for start in range(0, len(own), width)]
            packed = pack_best_fit([p[2] for p in pieces], width)
            matrix = np.full((len(packed), width), pad_id, "<u4")
            segments, lengths, resets = [], [], []
            for line, row in zip(matrix, packed):
                at = [0]
                for i, start, length in (pieces[p] for p in row):
                    line[at[-1] : at[-1] + length] = ids[i][start : start + length]
                    at.append(at[-1] + length)
                segments.append([{"doc_id": doc_ids[pieces[p][0]], "start": pieces[p][1], "length": pieces[p][2]} for p in row])
                lengths.append(at)
                resets.append(at[:-1] + [at[-1]] * (at[-1] < width))
            for a in range(0, len(packed), 256):
                b = min(a + 256, len(packed))
                yield pa.record_batch(
                    {
                        "row_id": pa.array(range(row_id + a, row_id + b), pa.int64()),
                        "ids": pa.array([line.tobytes() for line in matrix[a:b]], pa.binary()),
                        "cumulative_lengths": pa.array(lengths[a:b], pa.list_(pa.int32())),
                        "position_resets": pa.array(resets[a:b], pa.list_(pa.int32())),
                        "segments": pa.array(segments[a:b], pa.list_(_SEGMENT)),
                    }
                )
            row_id += len(packed)

    return rows


def packed_matrix(
    documents: DataFrame,
    vocabulary: str,
    width: int = 2048,
    end_id: int = 50256,
    pad_id: int = 50256,
    group_rows: int = 512,
) -> DataFrame:
    """Tokenize documents and pack them into the rows of a matrix of token ids.

    ``vocabulary`` is the path of a tokenizer file that every executor can open.  A document's ids
    are followed by ``end_id``; a document longer than ``width`` continues in further rows.

    Returns a row per matrix row: ``row_id``, ``ids`` (``width`` little-endian unsigned 32-bit
    ids, padded with ``pad_id``), ``cumulative_lengths`` (0 and the end of each segment, for
    attention kernels), ``position_resets`` (columns where positions start again from 0, that of
    the padding included) and ``segments`` (``doc_id``, ``start`` in the document, ``length``).

    A null or empty text is its ``end_id`` alone.  Repeated rows are packed once each.  Other
    columns are ignored.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _rows(vocabulary, width, end_id, pad_id, group_rows),
        "row_id long, ids binary, cumulative_lengths array<int>, position_resets array<int>, "
        "segments array<struct<doc_id: long, start: long, length: int>>",
    )
