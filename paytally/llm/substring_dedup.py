"""Removal of word sequences that already occur earlier in the corpus.

The search seeds on winnowed anchors and extends them both ways:

1. Of every window of ``min_words`` words, the 5-word anchor with the least
   hash is its seed, so equal windows always share a seed.  One anchor stands
   for several neighbouring windows; together they form its *extent*.
2. Documents are joined on anchors.  Anchors of one document only are dropped.
3. Each match is extended both ways.  Where the whole extent is equal to that of an earlier
   document, all its windows repeat.  Where only a part is, single windows are compared.
4. Overlapping repeated windows are joined into maximal repeats.

Everything is keyed by hashes and aggregated before it is shuffled, so a passage found in a
third of all documents meets in no single task, and no pairs of documents are formed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paytally.llm.skew import join_unique
from paytally.llm.storage import discard, stored
from paytally.llm.words import Words, hash_words, slices, split_words

ANCHOR_WORDS = 5
_LOW = np.int64(0xFFFFFFFF)
_WORD = re.compile(rb"[^ \t\n\x0b\x0c\r]+")


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """For each start, the index of the leftmost least value among the ``width`` that follow."""
    best = np.arange(len(values))
    have = 1
    while have < width:
        step = min(have, width - have)
        left, right = best[: len(best) - step], best[step:]
        best = np.where(values[left] <= values[right], left, right)
        have += step
    return best


def _window_starts(words: Words, min_words: int) -> np.ndarray:
    owner = words.owner()
    if len(owner) < min_words:
        return np.zeros(0, np.int64)
    return np.nonzero(owner[: len(owner) - min_words + 1] == owner[min_words - 1 :])[0]


def _anchors(words: Words, min_words: int) -> tuple[np.ndarray, ...]:
    """Anchors as (text, seed hash, extent hash, first and last window start within the text)."""
    starts = _window_starts(words, min_words)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    size = min(ANCHOR_WORDS, min_words)
    grams = words.spans(np.arange(len(words.hashes) - size + 1), size)
    anchor = _least(grams, min_words - size + 1)[starts]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1))
    first = starts[new]
    last = starts[np.append(np.nonzero(new)[0][1:], len(starts)) - 1]
    at = anchor[new]
    extent = words.spans(first, last - first + min_words) + (at - first).astype(np.uint64)
    text = np.searchsorted(words.bounds, first, side="right") - 1
    base = words.bounds[text]
    return text, grams[at].view(np.int64), extent.view(np.int64), first - base, last - base


def _seed_rows(min_words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            for a, b in slices(texts):
                text, seed, extent, first, last = _anchors(hash_words(texts[a:b]), min_words)
                once = _first_of(text, extent)
                yield pa.record_batch(
                    {
                        "seed": seed[once],
                        "extent": extent[once],
                        "doc_id": ids[a:b][text[once]],
                        "windows": ((first << 32) | last)[once],
                    }
                )

    return rows


def _first_of(text: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Where each value occurs for the first time within its text."""
    if not len(text):
        return np.zeros(0, np.int64)
    order = np.lexsort((value, text))
    new = np.append(True, (text[order][1:] != text[order][:-1]) | (value[order][1:] != value[order][:-1]))
    return np.sort(order[new])


def _unpack(packed: pa.Scalar, count: int) -> np.ndarray:
    """A mask over ``count`` window starts from packed (first, last) pairs."""
    edges = np.zeros(count + 1, np.int64)
    if packed.is_valid and len(packed.values):
        windows = packed.values.to_numpy()
        np.add.at(edges, np.minimum(windows >> 32, count), 1)
        np.add.at(edges, np.minimum((windows & _LOW) + 1, count), -1)
    return np.cumsum(edges[:-1]) > 0


def _window_rows(min_words: int):
    """Single windows below the anchors whose extents matched only in part."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.greater(pc.list_value_length(batch.column(2)).fill_null(0), 0))
            ids, texts, open_windows = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1), batch.column(2)
            for a, b in slices(texts):
                words = hash_words(texts[a:b])
                starts = np.concatenate(
                    [
                        np.nonzero(_unpack(packed, max(0, n - min_words + 1)))[0] + base
                        for packed, n, base in zip(open_windows[a:b], words.counts.tolist(), words.bounds.tolist())
                    ]
                )
                text = np.searchsorted(words.bounds, starts, side="right") - 1
                window = words.spans(starts, min_words).view(np.int64)
                once = _first_of(text, window)
                at = (starts - words.bounds[text])[once]
                yield pa.record_batch({"window": window[once], "doc_id": ids[a:b][text[once]], "windows": (at << 32) | at})

    return rows


def _repeats_within(words: Words, min_words: int) -> np.ndarray:
    """Starts of windows whose word sequence starts earlier in the same text."""
    starts = _window_starts(words, min_words)
    if not len(starts):
        return starts
    text = (np.searchsorted(words.bounds, starts, side="right") - 1).astype(np.uint64)
    window = words.spans(starts, min_words)
    short = np.sort((text << np.uint64(52)) | (window >> np.uint64(12)))
    doubtful = np.unique(short[1:][short[1:] == short[:-1]] >> np.uint64(52))
    some = np.isin(text, doubtful)
    starts, text, window = starts[some], text[some], window[some]
    again = np.ones(len(starts), bool)
    again[_first_of(text, window)] = False
    return starts[again]


def _without(text: str, removed: list[list[int]]) -> str:
    """``text`` without the words of each range; all else stays as it is.

    Of the white space on both sides of a range the one with more line breaks is left.
    """
    raw = text.encode("utf-8", "surrogatepass")
    words = [m.span() for m in _WORD.finditer(raw)]
    if removed == [[0, len(words)]]:
        return ""
    pieces, at = [], 0
    for first, end in removed:
        left = words[first - 1][1] if first else 0
        right = words[end][0] if end < len(words) else len(raw)
        before, after = raw[left : words[first][0]], raw[words[end - 1][1] : right]
        more = end < len(words) and before.count(b"\n") > after.count(b"\n")
        pieces += [raw[at:left], before if more or not first else after]
        at = right
    return b"".join([*pieces, raw[at:]]).decode("utf-8", "surrogatepass")


def _kept_rows(min_words: int, keep_layout: bool):
    """The text that is left of each document, and the maximal repeats taken out of it."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for a, b in slices(texts):
                part = batch.slice(a, b - a)
                words = hash_words(part.column("text"))
                edges = np.zeros(len(words.hashes) + 1, np.int64)
                found = [_repeats_within(words, min_words)]
                for name in ("whole", "single"):
                    lists = part.column(name)
                    for i in np.nonzero(pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False))[0].tolist():
                        mask = _unpack(lists[i], max(0, int(words.counts[i]) - min_words + 1))
                        found.append(np.nonzero(mask)[0] + words.bounds[i])
                starts = np.concatenate(found)
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + min_words, -1)
                removed = np.cumsum(edges[:-1]) > 0
                kept, repeats, n_removed = [], [], []
                for text, start, end in zip(part.column("text"), words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
                    gone = removed[start:end]
                    turns = np.nonzero(np.diff(np.concatenate([[False], gone, [False]])))[0].reshape(-1, 2).tolist()
                    repeats.append([{"start": s, "length": e - s} for s, e in turns])
                    n_removed.append(int(gone.sum()))
                    if keep_layout:
                        kept.append(_without(text.as_py(), turns) if turns else text.as_py())
                    else:
                        kept.append(b" ".join(compress(split_words(text.as_py()), (~gone).tolist())).decode("utf-8", "surrogatepass"))
                columns = {
                    "doc_id": part.column("doc_id"),
                    "n_words": pa.array(words.counts, pa.int64()),
                    "n_removed": pa.array(n_removed, pa.int64()),
                    "kept_text": pa.array(kept, pa.string()),
                    "repeats": pa.array(repeats, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
                }
                if "carried" in part.schema.names:
                    columns["carried"] = part.column("carried")
                yield pa.record_batch(columns)

    return rows


def _collected(condition: str, name: str):
    return F.collect_list(F.when(F.expr(condition), F.col("windows"))).alias(name)


def dedup_substrings(documents: DataFrame, min_words: int = 20, carry: bool = False, keep_layout: bool = False) -> DataFrame:
    """Take out every word covered by a ``min_words``-word sequence that starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same document.
    All windows are judged on the given texts, not on what is left of them.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the words left, joined by one
    space; with ``keep_layout`` the text as it is, without the words taken out) and ``repeats`` (start
    and length in words of each maximal repeat taken out).  Other columns are ignored; with ``carry``
    they come along in a struct ``carried``, so their names never clash.

    A null or blank text has no words and stays empty.  Rows that share a ``doc_id`` count as one
    document and each get a row.  A row without ``doc_id`` loses only what repeats within itself.
    """
    docs = documents.select("doc_id", "text")
    seeds = stored(
        docs.filter(F.col("doc_id").isNotNull()).mapInArrow(_seed_rows(min_words), "seed long, extent long, doc_id long, windows long"),
        "anchors",
    )
    shared = stored(
        seeds.groupBy("seed")
        .agg(
            F.min("doc_id").alias("first_doc"),
            F.max("doc_id").alias("last_doc"),
            F.min("extent").alias("least_extent"),
            F.max("extent").alias("most_extent"),
            F.count("*").alias("n"),
        )
        .filter("first_doc < last_doc")
        .select("seed", "first_doc", F.expr("least_extent = most_extent").alias("alike"), "n"),
        "shared-anchors",
    )
    matched = stored(join_unique(seeds, shared, ["seed"], "n").drop("seed", "n").filter("not alike or doc_id > first_doc"), "matches")
    discard(seeds, shared)
    whole = matched.filter("alike").select("doc_id", "windows", F.lit(True).alias("again"))
    partly = matched.filter("not alike").select("extent", "doc_id", "windows")
    earliest = partly.groupBy("extent").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n"))
    partly = join_unique(partly, earliest, ["extent"], "n").select("doc_id", "windows", F.expr("doc_id > first_doc").alias("again"))
    extended = stored(
        whole.unionByName(partly).groupBy("doc_id").agg(_collected("again", "whole"), _collected("not again", "open")),
        "repeated-extents",
    )
    discard(matched)

    windows = stored(
        docs.join(extended.select("doc_id", "open").filter("size(open) > 0"), "doc_id")
        .select("doc_id", "text", "open")
        .mapInArrow(_window_rows(min_words), "window long, doc_id long, windows long"),
        "windows",
    )
    first = (
        windows.groupBy("window")
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.count("*").alias("n"))
        .filter("first_doc < last_doc")
        .select("window", "first_doc", "n")
    )
    single = stored(
        join_unique(windows, first, ["window"], "n").filter("doc_id > first_doc").groupBy("doc_id").agg(F.collect_list("windows").alias("single")),
        "repeated-windows",
    )
    discard(windows)
    schema = StructType.fromDDL("doc_id long, n_words long, n_removed long, kept_text string, repeats array<struct<start: long, length: long>>")
    if carry:
        others = [F.col(f"`{c.replace('`', '``')}`") for c in documents.columns if c not in ("doc_id", "text")]
        docs = documents.select("doc_id", "text", F.struct(*(others or [F.lit(None).cast("int").alias("none")])).alias("carried"))
        schema = schema.add("carried", docs.schema["carried"].dataType)
    return (
        docs.join(extended.select("doc_id", "whole"), "doc_id", "left")
        .join(single, "doc_id", "left")
        .mapInArrow(_kept_rows(min_words, keep_layout), schema)
    )
