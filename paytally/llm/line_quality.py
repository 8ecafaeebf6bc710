"""Document quality from a linear-chain conditional random field over lines.

Every line that holds a word is good or bad.  The model sees measures of the line and of the lines
before and after it, and learns which labels follow each other.  Forward and backward messages give
each line's probability of being good; a document's score is their mean, weighted by line length.

Only whole documents are labelled, so in training all lines of a document carry its label.  The
chain then lets clear lines decide about unclear ones next to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm.words import SPACES, Words, hash_words, slices

# Bytes counted in each line.  Letters beyond ASCII count as lower case.
CLASSES = [
    range(65, 91),
    [*range(97, 123), *range(128, 256)],
    range(48, 58),
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"!?",
]
MEASURES = 10
MOST_TRAINING_LINES = 200  # in a document that is learned from


@dataclass
class Lines:
    """The lines with words of several texts; a text without words has one line."""

    measures: np.ndarray
    sizes: np.ndarray  # bytes, at least 1
    owner: np.ndarray  # the text of each line
    number: np.ndarray  # place among all lines of its text, from 0
    first: np.ndarray  # whether it opens its text


def _counts(data: np.ndarray, members, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many bytes of each line are among ``members``."""
    table = np.zeros(256, np.int32)
    table[list(members)] = 1
    total = np.zeros(len(data) + 1, np.int32)
    np.cumsum(table[data], out=total[1:])
    return total[ends] - total[starts]


def _repeated(words: Words, width: int) -> np.ndarray:
    """Whether the ``width`` words from each word on occur earlier in its text."""
    again, owner = np.zeros(len(words.hashes), bool), words.owner()
    if len(owner) >= width:
        starts = np.nonzero(owner[: len(owner) - width + 1] == owner[width - 1 :])[0]
        keys = (owner[starts].astype(np.uint64) << np.uint64(50)) | (words.spans(starts, width) >> np.uint64(14))
        order = np.argsort(keys, kind="stable")
        again[starts[order[1:][keys[order[1:]] == keys[order[:-1]]]]] = True
    return again


def read_lines(texts: pa.Array) -> Lines:
    """Measure every line of up to 16,384 texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    breaks = np.nonzero(data == 10)[0]
    closing = np.argsort(np.concatenate([2 * offsets[1:], 2 * breaks + 1]), kind="stable")
    ends = np.concatenate([offsets[1:], breaks])[closing]
    is_last = closing < len(texts)
    starts = np.append(0, ends[:-1] + ~is_last[:-1])
    owner = np.cumsum(is_last) - is_last

    space = np.zeros(256, bool)
    space[list(SPACES)] = True
    opens = ~space[data]
    within = np.ones(len(data), bool)
    within[offsets[:-1][offsets[:-1] < len(data)]] = False
    opens[1:] &= space[data[:-1]] | ~within[1:]
    before = np.append(0, np.cumsum(opens))
    n_words, first_word = before[ends] - before[starts], before[starts]
    words = hash_words(texts)
    number = np.arange(len(owner)) - np.searchsorted(owner, owner)
    used = (n_words > 0) | (is_last & (words.counts[owner] == 0))
    starts, ends, owner, number, n_words, first_word = (x[used] for x in (starts, ends, owner, number, n_words, first_word))

    def share(marks: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(marks))
        return (total[first_word + n_words] - total[first_word]) / np.maximum(n_words, 1)

    sizes = np.maximum(ends - starts, 1)
    upper, lower, digit, symbol, loud = (_counts(data, c, starts, ends) for c in CLASSES)
    like_last = np.append(False, words.hashes[1:] == words.hashes[:-1])[: len(words.hashes)]
    measures = [
        np.log1p(sizes) / 5,
        np.log1p(n_words) / 4,
        np.minimum(sizes / np.maximum(n_words, 1), 40) / 10,
        upper / np.maximum(upper + lower, 1),
        np.sqrt(np.minimum(symbol / np.maximum(n_words, 1), 4)),
        np.sqrt(np.minimum(loud / np.maximum(n_words, 1), 4)),
        np.sqrt(digit / sizes),
        np.sqrt(share(like_last)),
        np.sqrt(share(_repeated(words, 3))),
        (upper + lower) / sizes,
    ]
    return Lines(np.stack(measures, 1).astype(np.float32), sizes, owner, number, np.append(True, owner[1:] != owner[:-1])[: len(owner)])


def _features(measures: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Measures of each line and its neighbours in the same text, and which neighbours there are."""
    last = np.append(first[1:], True)
    before = np.where(first[:, None], 0, np.roll(measures, 1, 0))
    after = np.where(last[:, None], 0, np.roll(measures, -1, 0))
    return np.column_stack([measures, before, after, ~first, ~last, np.ones(len(first))]).astype(np.float32)


def _products(steps: np.ndarray, longest: int) -> np.ndarray:
    """Running products of 2 x 2 matrices (2, 2, n) from each text's first line on, each scaled to a largest entry of 1.

    The matrix of a first line has equal rows, so what lies before it has no effect.
    """
    out, width = steps, 1
    while width < longest:
        joined = out.copy()
        left, right = out[..., :-width], out[..., width:]
        joined[..., width:] = left[:, 0, None] * right[0] + left[:, 1, None] * right[1]
        out, width = joined / np.maximum(np.maximum(joined[0, 0], joined[0, 1]), np.maximum(joined[1, 0], joined[1, 1])), 2 * width
    return out


@dataclass
class LineModel:
    """Weights of a line's features for being good, and of each label after each."""

    weights: np.ndarray
    follows: np.ndarray

    def messages(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each line's matrix (2, 2, n), and its forward and backward messages (2, n)."""
        goodness = np.clip(features @ self.weights, -30, 30).astype(float)
        own = np.stack([np.exp(-np.maximum(goodness, 0)), np.exp(np.minimum(goodness, 0))])
        steps = np.where(first, 1.0, np.exp(self.follows - self.follows.max())[:, :, None]) * own
        longest = int(np.diff(np.append(np.nonzero(first)[0], len(first))).max())
        forward = _products(steps, longest).sum(0)
        # Read backwards, a text opens with its last line.
        last = np.append(first[1:], True)
        pull = np.where(last, 1.0, np.swapaxes(np.roll(steps, -1, 2), 0, 1))
        backward = _products(pull[..., ::-1], longest)[..., ::-1].sum(0)
        return steps, forward / forward.sum(0), backward / backward.sum(0)

    def good(self, measures: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of each line to be good, given its whole text."""
        _, forward, backward = self.messages(_features(measures, first), first)
        both = forward * backward
        return both[1] / both.sum(0)


def _fit(measures: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = 300, rate: float = 0.2, decay: float = 1e-5) -> LineModel:
    """Maximum likelihood by gradient steps of adapted size (Adam), with decay of weights."""
    features = _features(measures, first)
    model = LineModel(np.zeros(features.shape[1]), np.zeros((2, 2)))
    size = features.shape[1]
    mean, square = np.zeros(size + 4), np.zeros(size + 4)
    inner = np.nonzero(~first)[0]
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[inner - 1], labels[inner]), 1)
    for turn in range(1, rounds + 1):
        steps, forward, backward = model.messages(features, first)
        both = forward * backward
        slope = features.T @ (labels - both[1] / both.sum(0))
        pairs = forward[:, None, inner - 1] * steps[..., inner] * backward[:, inner]
        pairs = seen - (pairs / pairs.sum((0, 1))).sum(2)
        slope = np.append(slope, pairs) / len(labels) - decay * np.append(model.weights, model.follows)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        change = rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
        model = LineModel(model.weights + change[:size], model.follows + change[size:].reshape(2, 2))
    return model


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch.column(0)):
            lines = read_lines(batch.column(0)[a:b])
            bounds = np.append(np.nonzero(lines.first)[0], len(lines.first)).tolist()
            labels = batch.column(1)[a:b].to_pylist()
            kept = [(lines.measures[s:e].tobytes(), y) for s, e, y in zip(bounds, bounds[1:], labels) if e - s <= MOST_TRAINING_LINES]
            yield pa.record_batch({"measures": pa.array([m for m, _ in kept], pa.binary()), "label": pa.array([y for _, y in kept], pa.int32())})


def train_line_model(documents: DataFrame, labels: DataFrame, most_documents: int = 4000) -> LineModel:
    """Learn from ``documents`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``quality``) calls good (1) or bad (0).

    At most ``most_documents`` labelled ids are used, drawn by a hash of the id, and of these the
    documents of up to 200 lines.  Labels other than 0 and 1 and rows without an id are left out.
    Without any labelled document every line is as likely good as bad.
    """
    drawn = labels.filter("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    drawn = drawn.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_documents)
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(drawn), "doc_id")
        .select("text", "label")
        .mapInArrow(_training_rows, "measures binary, label int")
        .toArrow()
    )
    rows = sorted(zip(rows["measures"].to_pylist(), rows["label"].to_pylist()))
    if not rows:
        return LineModel(np.zeros(3 * MEASURES + 3), np.zeros((2, 2)))
    measures = [np.frombuffer(m, np.float32).reshape(-1, MEASURES) for m, _ in rows]
    sizes = np.array([len(m) for m in measures])
    first = np.zeros(sizes.sum(), bool)
    first[np.cumsum(sizes) - sizes] = True
    return _fit(np.concatenate(measures), first, np.repeat(np.array([y for _, y in rows]), sizes))


def score_lines(documents: DataFrame, model: LineModel) -> DataFrame:
    """Score the quality of whole texts.

    Returns ``doc_id``, ``score`` (0 to 1, the mean probability of its lines to be good, weighted by
    their bytes), ``n_lines`` (lines with a word) and ``bad_lines`` (numbers, from 0, of lines more
    likely bad than good).

    A null, empty or blank text counts as one line without words: it gets a score but has no lines.
    Repeated rows and rows without an id are scored once each.  Other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                lines = read_lines(batch.column(1)[a:b])
                good = model.good(lines.measures, lines.first)
                weight = np.bincount(lines.owner, lines.sizes, minlength=b - a)
                score = np.bincount(lines.owner, lines.sizes * good, minlength=b - a) / weight
                worded = lines.measures[:, 1] > 0
                bad = worded & (good < 0.5)
                bounds = np.append(0, np.cumsum(np.bincount(lines.owner[bad], minlength=b - a)))
                yield pa.record_batch(
                    {
                        "doc_id": batch.column(0)[a:b],
                        "score": np.clip(score, 0, 1),
                        "n_lines": np.bincount(lines.owner[worded], minlength=b - a),
                        "bad_lines": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(lines.number[bad], pa.int32())),
                    }
                )

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id long, score double, n_lines long, bad_lines array<int>")
