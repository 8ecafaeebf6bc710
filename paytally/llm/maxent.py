"""Language-model scores from a hashed maximum-entropy model.

Every token is predicted from the tokens just before it.  Its features are the last token, the last
two in order, and the second last alone (a skip feature).

The softmax is factored into classes.  Tokens are dealt to 4096 leaves: frequent ones each alone, all
others by word ending.  16 classes of 16 subclasses of 16 leaves follow the order of word endings, so
words of like form are close.  At each of the three levels a softmax over 16 branches adds up the
weights of the features there, starting from the branches' shares in training.  A row of 16 weights
belongs to a feature and a node together; rows lie in a hashed table that grows with the training
texts.  Within a shared leaf smoothed counts give the token.

Token counts cover all training texts.  The weights are trained by distributed gradient updates: every
task improves a copy on its own share of the texts and sends only the rows it changed, which are
averaged by how much each task has learned about them.  Each training text is used once.

Counts of the most frequent tokens travel to all tasks; those of all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm.storage import stored
from paytally.llm.words import hash_words, mix, slices

END = np.uint64(0x656E64)  # stands for the end of a text
BRANCHES, LEVELS = 16, 3
LEAVES = BRANCHES**LEVELS
SHARED_LEAVES = 512
LEAST_COUNT = 16  # of a token with a leaf of its own
ROW_TOKENS = 1024  # training tokens for each row of weights
LEAST_ROWS = 1 << 16
BLOCK_ROWS = 1 << 14  # rows that are averaged together
TASK_TOKENS = 8_000_000
BATCH = 4096  # tokens in a gradient step


@dataclass
class Vocabulary:
    """What is known of tokens everywhere: their leaves, and the counts of frequent ones."""

    own: np.ndarray  # sorted hashes of tokens that are alone in a leaf
    own_leaf: np.ndarray
    tail_leaf: np.ndarray  # leaf by the last two bytes
    log_room: np.ndarray  # log10 of the smoothed count of each leaf
    priors: np.ndarray  # log share of each branch, by node
    frequent: np.ndarray  # sorted hashes
    frequent_counts: np.ndarray
    total: int
    distinct: int

    def leaves(self, tokens: np.ndarray, tails: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaf of each token, and whether it is alone there."""
        at = np.minimum(np.searchsorted(self.own, tokens), len(self.own) - 1)
        alone = self.own[at] == tokens
        return np.where(alone, self.own_leaf[at], self.tail_leaf[tails]), alone


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes with an end after each text, their endings, and the texts' bounds."""
    words = hash_words(texts, lower=True)
    ends = words.bounds[1:]
    return np.insert(words.hashes, ends, END), np.insert(words.tails, ends, 0), words.bounds + np.arange(len(words.bounds))


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch.column(0)):
            tokens, tails, _ = _tokens(batch.column(0)[a:b])
            token, first, n = np.unique(tokens, return_index=True, return_counts=True)
            yield pa.record_batch({"token": token.view(np.int64), "tail": tails[first].astype(np.int32), "n": n})


def token_counts(texts: DataFrame) -> DataFrame:
    """``token`` (a hash), ``tail`` and ``n`` over all rows of the column ``text``."""
    rows = texts.select("text").mapInArrow(_count_rows, "token long, tail int, n long")
    return rows.groupBy("token").agg(F.max("tail").alias("tail"), F.sum("n").alias("n"))


def _frequent_tokens(counts: DataFrame, most: int) -> DataFrame:
    """The tokens of at least some count, chosen so that they are ``most`` at most; the end is always among them."""
    size = F.floor(F.log2("n") * 16).cast("int")
    least, held = None, 0
    for row in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        held += row["count"]
        if held >= most:
            break
        least = row["size"]
    return counts.filter((F.col("token") == int(END)) | (size >= least if least is not None else F.lit(False)))


def read_vocabulary(counts: DataFrame, most_frequent: int = 1_000_000) -> Vocabulary:
    """Collect the bounded parts of the counts: totals per word ending and at most about ``most_frequent`` tokens."""
    top = _frequent_tokens(counts, most_frequent).toArrow()
    token, n, tail = top["token"].to_numpy().view(np.uint64), top["n"].to_numpy(), top["tail"].to_numpy()
    tails = counts.groupBy("tail").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).toArrow().to_pandas()
    if not len(token):
        token, n, tail = np.array([END]), np.zeros(1, np.int64), np.zeros(1, np.int32)
    order = np.argsort(token)
    token, n, tail = token[order], n[order], tail[order]
    alone = np.nonzero((n >= LEAST_COUNT) | (token == END))[0]
    alone = np.sort(alone[np.argsort(-n[alone], kind="stable")][: LEAVES - SHARED_LEAVES])
    room = np.zeros(65536)
    room[tails["tail"].to_numpy()] = (tails["n"] + 0.5 * tails["distinct"]).to_numpy(float)
    np.add.at(room, tail[alone], -(n[alone] + 0.5))
    room = np.maximum(room, 0)

    # Endings, last byte first, are cut into shared leaves of like weight; lone tokens stand among them.
    ending = (np.arange(65536) & 255) * 256 + (np.arange(65536) >> 8)
    by_ending = np.argsort(ending)
    share = np.cumsum(room[by_ending]) / max(room.sum(), 1e-9)
    group = np.empty(65536, np.int64)
    group[by_ending] = np.minimum((share * SHARED_LEAVES).astype(np.int64), SHARED_LEAVES - 1)
    first = np.full(SHARED_LEAVES, 65535)
    np.minimum.at(first, group, ending)
    place = np.argsort(np.argsort(np.concatenate([ending[tail[alone]], first]), kind="stable"), kind="stable")
    place = place * LEAVES // len(place)
    tail_leaf = place[len(alone) :][group]
    weights = np.full(LEAVES, 1e-3)
    weights[place[: len(alone)]] = n[alone] + 0.5
    weights[place[len(alone) :]] = 0.5
    np.add.at(weights, tail_leaf, room)
    priors = []
    for level in range(LEVELS):
        branches = weights.reshape(BRANCHES ** (level + 1), -1).sum(1).reshape(-1, BRANCHES)
        priors.append(np.log(branches / branches.sum(1, keepdims=True)))
    return Vocabulary(
        token[alone], place[: len(alone)], tail_leaf, np.log10(weights), np.concatenate(priors).astype(np.float32), token, n, int(tails["n"].sum()), int(tails["distinct"].sum())
    )


def _features(tokens: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The hashed features of each token's context; what lies before its text counts as one more token."""
    place = np.arange(len(tokens)) - np.repeat(bounds[:-1], np.diff(bounds))
    single = mix(tokens)
    last = []
    for back in (1, 2):
        found = np.zeros(len(tokens), np.uint64)
        found[back:] = np.where(place[back:] >= back, single[:-back], np.uint64(0))
        last.append(mix(found + np.uint64(back)))
    return [last[0], mix(last[0] * np.uint64(3) + last[1]), last[1]]


_FIRST_NODE = np.array([0, 1, 1 + BRANCHES])  # of each level
_ONES = np.ones(BRANCHES, np.float32)
_NODE_HASHES = mix(np.arange(1, 2 + BRANCHES + BRANCHES**2, dtype=np.uint64))


def _branches(vocabulary: Vocabulary, weights: np.ndarray, leaves: np.ndarray, features: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The branch taken at each level, level by level, the rows of weights that matter there, and the log odds of all branches."""
    steps = [BRANCHES ** (LEVELS - level) for level in range(LEVELS)]
    nodes = np.concatenate([first + leaves // step for first, step in zip(_FIRST_NODE, steps)])
    taken = np.concatenate([leaves * BRANCHES // step % BRANCHES for step in steps])
    hashes = _NODE_HASHES[nodes]
    rows = [((np.tile(f, LEVELS) ^ hashes) & np.uint64(len(weights) - 1)).view(np.int64) for f in features]
    odds = vocabulary.priors.take(nodes, 0)
    for row in rows:
        odds += weights.take(row, 0)
    return taken, rows, np.clip(odds, -80, 80, out=odds)


def _trained(weights: np.ndarray, vocabulary: Vocabulary, rate: float):
    """Gradient steps over the texts of one task; gives the rows it changed and how much it learned about each."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, learned = weights.copy(), np.zeros(len(weights), np.float32)
        for batch in batches:
            for a, b in slices(batch.column(0), most_bytes=1_000_000):
                tokens, tails, bounds = _tokens(batch.column(0)[a:b])
                features, leaves = _features(tokens, bounds), vocabulary.leaves(tokens, tails)[0]
                for at in range(0, len(tokens), BATCH):
                    part = slice(at, at + BATCH)
                    taken, places, odds = _branches(vocabulary, own, leaves[part], [f[part] for f in features])
                    slope = np.exp(odds, out=odds)
                    slope /= -(slope @ _ONES)[:, None]
                    slope.ravel()[np.arange(len(taken)) * BRANCHES + taken] += 1
                    for place in places:
                        order = np.argsort(place)
                        place = place.take(order)
                        first = np.nonzero(np.append(True, place[1:] != place[:-1]))[0]
                        place, total = place[first], np.add.reduceat(slope.take(order, 0), first)
                        learned[place] += np.einsum("ij,ij->i", total, total)
                        own[place] += total * (rate / np.sqrt(1 + learned.take(place)))[:, None]
        for block in range(0, len(weights), BLOCK_ROWS):
            changed = block + np.nonzero(learned[block : block + BLOCK_ROWS])[0]
            if len(changed):
                change = (own[changed] - weights[changed]).astype(np.float16)
                columns = {"row": (changed - block).astype(np.uint16), "change": change, "learned": learned[changed]}
                yield pa.record_batch({"block": pa.array([block], pa.int32())} | {c: pa.array([v.tobytes()], pa.binary()) for c, v in columns.items()})

    return rows


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean change of each block of rows, each row by how much the tasks learned about it."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, row, change, learned in zip(*(batch.column(c).to_pylist() for c in ("block", "row", "change", "learned"))):
            row, learned = np.frombuffer(row, np.uint16), np.frombuffer(learned, np.float32)
            total = sums.setdefault(block, np.zeros((BLOCK_ROWS, BRANCHES + 1), np.float32))
            total[row, :-1] += np.frombuffer(change, np.float16).reshape(-1, BRANCHES) * learned[:, None]
            total[row, -1] += learned
    for block, total in sums.items():
        mean = total[:, :-1] / np.maximum(total[:, -1:], np.float32(1e-9))
        yield pa.record_batch({"block": pa.array([block], pa.int32()), "change": pa.array([mean.tobytes()], pa.binary())})


def train_weights(texts: DataFrame, vocabulary: Vocabulary, most_rows: int = 1 << 20, rate: float = 0.5) -> np.ndarray:
    """The hashed table of weights, learned from the column ``text``.

    It has a row per 1024 training tokens, rounded up to a power of two, and ``most_rows`` (a power of two) at most: the
    table must fit a task's memory, at 64 bytes a row.
    """
    wanted = 1 << max(0, (vocabulary.total // ROW_TOKENS - 1).bit_length())
    weights = np.zeros((min(most_rows, max(LEAST_ROWS, wanted)), BRANCHES), np.float32)
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, vocabulary.total // TASK_TOKENS)
    changes = texts.select("text").coalesce(tasks).mapInArrow(_trained(weights, vocabulary, rate), "block int, row binary, change binary, learned binary")
    for row in changes.repartition("block").mapInArrow(_averaged, "block int, change binary").toLocalIterator():
        weights[row["block"] : row["block"] + BLOCK_ROWS] += np.frombuffer(row["change"], np.float32).reshape(-1, BRANCHES)
    return weights


def _path_logs(weights: np.ndarray, vocabulary: Vocabulary, leaves: np.ndarray, features: list[np.ndarray]) -> np.ndarray:
    """Natural log of each leaf's probability in its context."""
    logs = np.zeros(len(leaves))
    for at in range(0, len(leaves), BATCH):
        part = slice(at, at + BATCH)
        taken, _, odds = _branches(vocabulary, weights, leaves[part], [f[part] for f in features])
        own = odds.ravel().take(np.arange(len(taken)) * BRANCHES + taken)
        logs[part] = (own - np.log(np.exp(odds, out=odds) @ _ONES)).reshape(LEVELS, -1).sum(0, dtype=float)
    return logs


def _score_rows(weights: np.ndarray, vocabulary: Vocabulary):
    """A row per text, and one per text and token whose count must be joined."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for a, b in slices(batch.column(1), most_bytes=1_000_000):
                tokens, tails, bounds = _tokens(batch.column(1)[a:b])
                owner = np.repeat(np.arange(b - a), np.diff(bounds))
                leaves, alone = vocabulary.leaves(tokens, tails)
                logs = _path_logs(weights, vocabulary, leaves, _features(tokens, bounds)) / np.log(10)
                at = np.minimum(np.searchsorted(vocabulary.frequent, tokens), len(vocabulary.frequent) - 1)
                common = vocabulary.frequent[at] == tokens
                plain = np.where(common, np.log10(vocabulary.frequent_counts[at] + 0.5), 0)
                logs -= np.where(alone, np.where(common, plain, 0), vocabulary.log_room[leaves])
                rare = np.nonzero(~common)[0]
                rare = rare[np.lexsort((tokens[rare], owner[rare]))]
                new = np.append(True, (tokens[rare][1:] != tokens[rare][:-1]) | (owner[rare][1:] != owner[rare][:-1]))[: len(rare)]
                times = np.diff(np.append(np.nonzero(new)[0], len(rare)))
                rare = rare[new]
                n, m = b - a, len(rare)
                text = np.concatenate([np.arange(n), owner[rare]])
                pad = lambda column: np.concatenate([column, np.zeros(m, column.dtype)])
                yield pa.record_batch(
                    {
                        "row": number + text,
                        "doc_id": batch.column(0)[a:b].take(pa.array(text)),
                        "token": np.concatenate([mix(number + np.arange(n, dtype=np.uint64)), tokens[rare]]).view(np.int64),
                        "times": np.concatenate([np.zeros(n, np.int64), times]),
                        "n_tokens": pad(np.diff(bounds)),
                        "n_known": pad(np.bincount(owner[common], minlength=n)),
                        "plain": pad(np.bincount(owner, plain, minlength=n)),
                        "model": pad(np.bincount(owner, logs, minlength=n)),
                    }
                )
                number += n

    return rows


def score_texts(documents: DataFrame, training: DataFrame, most_rows: int = 1 << 20, most_frequent: int = 1_000_000) -> DataFrame:
    """Score whole texts by a model learned from ``training``.

    Both tables have ``doc_id`` and ``text``.  Tokens are words with A-Z in lower case, and one end
    per text.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed single-token counts) and
    ``score`` (log10 probability by the model).

    A null or empty text is its end alone.  Repeated rows are scored once each.  With no training
    text all tokens are unknown.  Other columns are ignored.
    """
    counts = stored(token_counts(training), "token-counts")
    vocabulary = read_vocabulary(counts, most_frequent)
    weights = train_weights(training, vocabulary, most_rows)
    rows = documents.select("doc_id", "text").mapInArrow(
        _score_rows(weights, vocabulary),
        "row long, doc_id long, token long, times long, n_tokens long, n_known long, plain double, model double",
    )
    seen = F.coalesce("n", F.lit(0))
    log_count = F.col("times") * F.log10(seen + 0.5)
    share = float(np.log10(vocabulary.total + 0.5 * (vocabulary.distinct + 1)))
    return (
        rows.join(counts.select("token", "n"), "token", "left")
        .groupBy("row", "doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(seen > 0, F.col("times")).otherwise(0)).alias("n_known"),
            F.sum(F.col("plain") + log_count).alias("plain"),
            F.sum("model").alias("model"),
        )
        .select(
            "doc_id",
            "n_tokens",
            "n_known",
            F.lit(vocabulary.total).cast("long").alias("train_tokens"),
            (F.col("plain") - F.col("n_tokens") * share).alias("base_score"),
            (F.col("plain") + F.col("model")).alias("score"),
        )
    )
