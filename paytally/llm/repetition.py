"""Quality rules on repetition inside a document, found with suffix arrays over its words.

The suffixes of a text are sorted by prefix doubling.  Neighbours in that order share the longest
common prefixes, and the intervals these form are the text's maximal repeated substrings.  A text
fails if the union of their spans covers too much of it, or if one repeat is too long.

Only suffixes whose first ``min_repeat`` words occur again in the same text can start a repeat, so
only those are sorted.  Each document is judged on its own: there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paytally.llm.words import Words, hash_words, slices

SYMBOLS = b"#*$%&|<>"
_BITS = np.uint64(52)


def _found_again(words: Words, width: int) -> np.ndarray:
    """Starts of ``width``-word windows that the same text holds twice or more, the first included."""
    owner = words.owner()
    if len(owner) < width:
        return np.zeros(0, np.int64)
    starts = np.nonzero(owner[: len(owner) - width + 1] == owner[width - 1 :])[0]
    if not len(starts):
        return starts
    keys = (owner[starts].astype(np.uint64) << _BITS) | (words.spans(starts, width) >> np.uint64(12))
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return starts[:0]
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return starts[twice[at] == keys]


def _covered(total: int, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    edges = np.zeros(total + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return np.cumsum(edges[:-1]) > 0


def _ranked(*columns: np.ndarray) -> np.ndarray:
    """Dense ranks of rows in lexicographic order; equal rows share one, numbered by its first place."""
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[order][1:] != column[order][:-1]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return rank


def _sorted_suffixes(words: Words, starts: np.ndarray, width: int) -> np.ndarray:
    """``starts`` in suffix order; the suffixes of one text lie together.

    ``starts`` must hold every start whose next ``width`` words occur again in its text.
    """
    owner = words.owner()
    after = starts + width
    after = after[after < len(owner)]
    all_starts = np.union1d(starts, after[owner[after] == owner[after - width]])
    text = owner[all_starts]
    end = words.bounds[text + 1]
    hashes = np.append(words.hashes, np.uint64(0))
    rank = _ranked(text, *(hashes[np.where(all_starts + i < end, all_starts + i, -1)] for i in range(width)))
    while True:
        tied = np.nonzero(np.bincount(rank, minlength=len(rank))[rank] > 1)[0]
        if not len(tied):
            break
        ahead = all_starts[tied] + width
        at = np.minimum(np.searchsorted(all_starts, ahead), len(all_starts) - 1)
        then = np.where(ahead < end[tied], rank[at], -1)
        inner = _ranked(rank[tied], then)
        lowest = np.full(len(rank), len(rank))
        np.minimum.at(lowest, rank[tied], inner)
        rank[tied] += inner - lowest[rank[tied]]
        width *= 2
    order = all_starts[np.argsort(rank)]
    return order[np.isin(order, starts)]


def _common_prefix(words: Words, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length in words of the longest common prefix of suffixes of one text."""
    end = words.bounds[np.searchsorted(words.bounds, left, side="right")]
    room = end - np.maximum(left, right)
    length = np.zeros(len(left), np.int64)
    step = 1 << int(room.max()).bit_length() if len(room) else 0
    while step:
        can = np.nonzero(length + step <= room)[0]
        same = words.spans(left[can] + length[can], step) == words.spans(right[can] + length[can], step)
        length[can[same]] += step
        step >>= 1
    return length


def repeated_spans(words: Words, min_repeat: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the longest repeat of ``min_repeat`` words or more from each start that has one."""
    starts = _found_again(words, min_repeat)
    if not len(starts):
        return starts, starts
    order = _sorted_suffixes(words, starts, min_repeat)
    text = np.searchsorted(words.bounds, order, side="right") - 1
    shared = np.zeros(len(order) + 1, np.int64)
    near = np.nonzero(text[1:] == text[:-1])[0]
    shared[near + 1] = _common_prefix(words, order[near], order[near + 1])
    longest = np.maximum(shared[:-1], shared[1:])
    real = longest >= min_repeat
    return order[real], longest[real]


@dataclass(frozen=True)
class Limits:
    """What a document may look like; see :func:`repetition_rules`."""

    min_words: int = 50
    most_repeat_words_pct: int = 50
    min_repeat: int = 10
    most_covered: float = 0.5
    longest_repeat: int = 200


def judge(texts: pa.Array, limits: Limits) -> dict[str, np.ndarray]:
    """The columns of :func:`repetition_rules` for a slice of texts."""
    words, count = hash_words(texts), len(texts)
    owner, n = words.owner(), words.counts
    again = _covered(len(owner), _found_again(words, 3), 3)
    starts, lengths = repeated_spans(words, limits.min_repeat)
    longest = np.zeros(count, np.int64)
    np.maximum.at(longest, owner[starts], lengths)
    covered = np.bincount(owner[_covered(len(owner), starts, lengths)], minlength=count)
    repeat_words = np.bincount(owner[again], minlength=count)
    word_chars, symbols, same_lines = [], [], []
    for text in texts:
        raw = (text.as_py() or "").encode("utf-8", "surrogatepass")
        shown = b"".join(raw.split())
        word_chars.append(len(shown.decode("utf-8", "surrogatepass")))
        symbols.append(len(shown) - len(shown.translate(None, SYMBOLS)))
        lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
        same_lines.append(len(lines) - len(set(lines)))
    repetitive = (covered > limits.most_covered * n) | (longest > limits.longest_repeat)
    failed = (n < limits.min_words) | (100 * repeat_words > limits.most_repeat_words_pct * n)
    return {
        "n_words": n.astype(np.int64),
        "word_chars": np.array(word_chars, np.int64),
        "n_symbols": np.array(symbols, np.int64),
        "n_dup_lines": np.array(same_lines, np.int64),
        "n_repeat_words": repeat_words.astype(np.int64),
        "repeat_covered": covered / np.maximum(n, 1),
        "longest_repeat": longest,
        "repetitive": repetitive,
        "base_failed": failed,
        "kept": ~failed & ~repetitive,
    }


def repetition_rules(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Judge each document by its length and by how much of it repeats.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines equal to an earlier one, blank ones
    aside), ``n_repeat_words`` (words in 3-word windows found twice or more), ``repeat_covered``
    (share of words inside repeats of ``min_repeat`` words or more), ``longest_repeat`` in words,
    ``repetitive`` (more than ``most_covered`` of the words, or a repeat above ``longest_repeat``),
    ``base_failed`` (fewer than ``min_words`` words, or more than ``most_repeat_words_pct`` per
    cent in repeated 3-word windows) and ``kept``.

    A null or blank text has no words and fails.  Repeated rows are judged alike, each on its own.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                yield pa.record_batch({"doc_id": batch.column(0)[a:b]} | judge(batch.column(1)[a:b], limits))

    return documents.select("doc_id", "text").mapInArrow(
        rows,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "repeat_covered double, longest_repeat long, repetitive boolean, base_failed boolean, kept boolean",
    )


def drop_repetitive(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that :func:`repetition_rules` keeps, with all their columns."""
    place = documents.columns.index("text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(place)):
                yield batch.slice(a, b - a).filter(pa.array(judge(batch.column(place)[a:b], limits)["kept"]))

    return documents.mapInArrow(rows, documents.schema)
