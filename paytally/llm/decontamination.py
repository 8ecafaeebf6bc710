"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items are joined on shared runs of ``min_match`` words, found by rolling
hashes.  For each pair, the longest match that overlaps no earlier tile is marked as a tile, again
and again, until none of ``min_match`` words is left.  The share of an item's words under tiles is
its coverage, which also finds passages whose parts stand in another order.

The benchmark travels to the documents in blocks of bounded size, one pass for each block, so
documents are never shuffled and a larger benchmark needs more passes, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm.words import hash_words, slices

SCHEMA = "doc_id long, item_id long, coverage double, matched_words long, longest_match long, tiles long"


def greedy_tiles(places: np.ndarray, item_places: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Tiles (start in the text, start in the item, length) from all pairs of equal ``width``-word runs."""
    order = np.lexsort((item_places, places - item_places))
    p, q = places[order], item_places[order]
    tiles = []
    while len(p):
        new = np.append(True, (np.diff(p) != 1) | (np.diff(q) != 1))
        first = np.nonzero(new)[0]
        length = np.diff(np.append(first, len(p))) + width - 1
        longest = first[length == length.max()]
        start = longest[np.lexsort((q[longest], p[longest]))[0]]
        tile = int(p[start]), int(q[start]), int(length.max())
        tiles.append(tile)
        free = ((p + width <= tile[0]) | (p >= tile[0] + tile[2])) & ((q + width <= tile[1]) | (q >= tile[1] + tile[2]))
        p, q = p[free], q[free]
    return tiles


def _matcher(items: pa.Table, min_match: int, least_coverage: float):
    """A function from texts to (text, item, matched words, longest match, tiles) of each pair found."""
    ids, bench = items["item_id"].to_pylist(), hash_words(items["text"].combine_chunks(), lower=True)
    owner = bench.owner()
    starts = np.arange(max(0, len(owner) - min_match + 1))
    starts = starts[owner[starts] == owner[starts + min_match - 1]]
    grams = bench.spans(starts, min_match) if len(starts) else np.zeros(0, np.uint64)
    order = np.argsort(grams, kind="stable")
    grams, starts = grams[order], starts[order]
    item_of, item_place = owner[starts], starts - bench.bounds[owner[starts]]
    likely = np.zeros(1 << 20, bool)  # most runs of a text are ruled out by this small table
    likely[(grams >> np.uint64(44)).astype(np.int64)] = True

    def matches(texts: pa.Array) -> Iterator[tuple[int, int | None, float, int, int, int]]:
        words = hash_words(texts, lower=True)
        text = words.owner()
        if len(text) < min_match or not len(grams):
            return
        own = words.spans(np.arange(len(text) - min_match + 1), min_match)
        at = np.nonzero(likely[(own >> np.uint64(44)).astype(np.int64)] & (text[: len(own)] == text[min_match - 1 :]))[0]
        low, high = np.searchsorted(grams, own[at], "left"), np.searchsorted(grams, own[at], "right")
        times = high - low
        hit = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        place = np.repeat(at, times)
        pair = text[place] * len(ids) + item_of[hit]
        order = np.argsort(pair, kind="stable")
        for group in np.split(order, np.nonzero(np.diff(pair[order]))[0] + 1) if len(order) else []:
            doc, item = divmod(int(pair[group[0]]), len(ids))
            tiles = greedy_tiles(place[group] - words.bounds[doc], item_place[hit[group]], min_match)
            matched = sum(t[2] for t in tiles)
            if matched >= least_coverage * bench.counts[item]:
                yield doc, ids[item], float(matched / bench.counts[item]), matched, max(t[2] for t in tiles), len(tiles)

    return matches


def _pair_rows(matches):
    names = [c.split()[0] for c in SCHEMA.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                found = [(batch.column(0)[a + doc].as_py(), *rest) for doc, *rest in matches(batch.column(1)[a:b])]
                if found:
                    yield pa.record_batch({name: pa.array(column) for name, column in zip(names, zip(*found))})

    return rows


def _clean_rows(matches, place: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(len(batch), bool)
            for a, b in slices(batch.column(place)):
                clean[[a + doc for doc, *_ in matches(batch.column(place)[a:b])]] = False
            yield batch.filter(pa.array(clean))

    return rows


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """The benchmark's items in tables of about ``block_bytes``; rows with nulls are left out."""
    items = benchmark.filter("item_id is not null and text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    for block in range(blocks):
        yield items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()


def contaminated_pairs(
    documents: DataFrame, benchmark: DataFrame, min_match: int = 5, least_coverage: float = 0.5, block_bytes: int = 4_000_000
) -> DataFrame:
    """Pairs of a document and a benchmark item of whose words it holds ``least_coverage`` or more.

    ``benchmark`` has ``item_id`` and ``text``.  Returns ``doc_id``, ``item_id``, ``coverage``,
    ``matched_words``, ``longest_match`` and ``tiles`` (number of matches).  Words are compared
    with A-Z in lower case.

    Null or blank texts match nothing, nor do items of fewer than ``min_match`` words.  Repeated
    rows give repeated pairs.  A document without ``doc_id`` is reported with a null id.  Items
    without ``item_id`` are left out.  Other columns are ignored.
    """
    docs = documents.select("doc_id", "text")
    return reduce(
        DataFrame.unionAll,
        [docs.mapInArrow(_pair_rows(_matcher(block, min_match, least_coverage)), SCHEMA) for block in _blocks(benchmark, block_bytes)],
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, min_match: int = 5, least_coverage: float = 0.5, block_bytes: int = 4_000_000
) -> DataFrame:
    """The documents that :func:`contaminated_pairs` reports with no item, with all their columns."""
    place = documents.columns.index("text")
    for block in _blocks(benchmark, block_bytes):
        documents = documents.mapInArrow(_clean_rows(_matcher(block, min_match, least_coverage), place), documents.schema)
    return documents
