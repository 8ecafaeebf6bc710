"""Near-duplicate documents by HyperMinHash.

A document is the set of its 5-word shingles.  Its sketch has 128 registers; a register holds the
least hash that fell into its bucket, compressed to the count of leading zeros and ten mantissa
bits.  The search runs in these steps:

1. Documents with equal sets are folded into one.
2. Bands of four compressed registers deal documents into buckets, and each member of a bucket is
   paired with the bucket's smallest document.
3. The registers estimate each pair's similarity, corrected for registers that agree by
   accident.  Pairs within reach of the threshold are confirmed on their full sets.
4. Confirmed links give components.  Members of one bucket that are still apart are compared with
   each other as well, on their full sets and in blocks, so no link is lost because it avoids the bucket's smallest document.

At the threshold of 0.75 a pair shares no band with a probability of about five in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm.components import connected_components
from paytally.llm.storage import discard, stored
from paytally.llm.words import hash_words, mix, slices

SHINGLE_WORDS = 5
REGISTERS = 128
BAND_REGISTERS = 4
MANTISSA_BITS = 10
VALUE_BITS = 45  # of a 52-bit hash, 7 choose the register
# A pair is confirmed on full sets if its estimate is within this many standard deviations.
REACH = 5.0
BLOCK = 256
_REGISTER_BYTES = 2 * REGISTERS


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of up to 4096 texts, sorted as (text << 52 | hash), and their number per text."""
    words = hash_words(texts, lower=True)
    n = words.counts
    per_text = np.where(n >= SHINGLE_WORDS, n - SHINGLE_WORDS + 1, np.minimum(n, 1))
    text = np.repeat(np.arange(len(n)), per_text)
    start = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + words.bounds[text]
    hashes = words.spans(start, np.minimum(n, SHINGLE_WORDS)[text])
    keys = np.sort((text.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return keys, np.bincount((keys >> np.uint64(52)).astype(np.int64), minlength=len(n))


def _registers(keys: np.ndarray, count: int) -> np.ndarray:
    """The sketch of each text: leading zeros and mantissa of the least value per register."""
    slot = (keys >> np.uint64(VALUE_BITS)).astype(np.int64)
    new = np.append(True, slot[1:] != slot[:-1]) if len(slot) else np.zeros(0, bool)
    least = (keys[new] & np.uint64((1 << VALUE_BITS) - 1)).astype(np.float64) + 0.5
    fraction, exponent = np.frexp(least)
    zeros = VALUE_BITS - exponent
    code = (zeros << MANTISSA_BITS) + ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64) + 1
    sketch = np.zeros((count, REGISTERS), np.uint16)
    sketch.ravel()[slot[new]] = code
    return _filled(sketch)


def _filled(sketch: np.ndarray) -> np.ndarray:
    """Let empty registers borrow from others in a fixed random order, so short texts compare fairly."""
    out = sketch.copy()
    row, col = np.nonzero((sketch == 0) & (sketch.any(1))[:, None])
    turn = 0
    while len(row):
        turn += 1
        at = (mix(col.astype(np.uint64) * np.uint64(1_000_003) + np.uint64(turn)) % np.uint64(REGISTERS)).astype(np.int64)
        value = sketch[row, at]
        out[row, col] = value
        row, col = row[value == 0], col[value == 0]
    return out


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch.column(1)):
            keys, sizes = _shingles(batch.column(1)[a:b])
            text, hashes = (keys >> np.uint64(52)).astype(np.int64), mix(keys & np.uint64((1 << 52) - 1))
            digest = np.zeros((b - a, 2), np.uint64)
            starts = np.cumsum(sizes) - sizes
            some = sizes > 0
            if some.any():
                digest[some, 0] = np.add.reduceat(hashes, starts[some])
                digest[some, 1] = np.add.reduceat(mix(hashes), starts[some])
            sketch = _registers(keys, b - a)
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0)[a:b],
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "digest": pa.array([x.tobytes() for x in digest], pa.binary()),
                    "sketch": pa.array([x.tobytes() for x in sketch], pa.binary()),
                }
            )


def sketches(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, a ``digest`` of the shingle set and its ``sketch``."""
    return documents.select("doc_id", "text").mapInArrow(
        _sketch_rows, "doc_id long, n_shingles long, digest binary, sketch binary"
    )


def _estimate(agree: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard similarity from agreeing registers, less those expected to agree by accident."""
    accident = 0.1697919487159 * 4 * n * m / (n + m) ** 2 / (1 << MANTISSA_BITS)
    return (agree / REGISTERS - accident) / (1 - accident)


def _least_estimate(similarity: float) -> float:
    return similarity - REACH * (similarity * (1 - similarity) / REGISTERS) ** 0.5


def _as_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _likely_pairs(similarity: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            agree = (_as_matrix(batch.column("sketch_a")) == _as_matrix(batch.column("sketch_b"))).sum(1)
            likely = _estimate(agree, batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy())
            yield batch.select(["a", "b"]).filter(pa.array(likely >= _least_estimate(similarity)))

    return rows


def _confirmed_pairs(similarity_pct: int):
    """Pairs whose full shingle sets are similar enough, compared as whole numbers."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text_a"), most_bytes=2_000_000):
                part = batch.slice(a, b - a)
                both = [_shingles(part.column(c)) for c in ("text_a", "text_b")]
                shared = np.intersect1d(both[0][0], both[1][0], assume_unique=True)
                common = np.bincount((shared >> np.uint64(52)).astype(np.int64), minlength=b - a)
                union = both[0][1] + both[1][1] - common
                yield part.select(["a", "b"]).filter(pa.array((common > 0) & (100 * common >= similarity_pct * union)))

    return rows


def _links_in_block(similarity: float):
    """Links between components that a block pair of one bucket shows, one for each two that join.

    Candidates by sketch are confirmed on their full sets right here, so no pair leaves the task
    unless it is a link.
    """
    pct = round(100 * similarity)

    def side(table: pa.Table, block: str) -> tuple:
        table = table.filter(pc.equal(table["block"], table[block])).combine_chunks()
        keys, sizes = _shingles(pa.concat_arrays(table["text"].chunks) if len(table) else pa.array([], pa.string()))
        hashes = keys & np.uint64((1 << 52) - 1)
        columns = (table[c].to_numpy() for c in ("doc_id", "component"))
        return *(c.copy() for c in columns), _as_matrix(table["sketch"]), hashes, sizes, np.cumsum(sizes) - sizes

    def rows(key: tuple, table: pa.Table) -> pa.Table:
        ids, group, sketch, hashes, sizes, starts = side(table, "low")
        ids2, group2, sketch2, hashes2, sizes2, starts2 = side(table, "high")
        links = []
        for i in range(len(ids)):
            apart = (group2 != group[i]) & (np.minimum(sizes2, sizes[i]) >= similarity * np.maximum(sizes2, sizes[i]) - 1e-6)
            near = np.nonzero(apart)[0]
            near = near[_estimate((sketch2[near] == sketch[i]).sum(1), sizes2[near], sizes[i]) >= _least_estimate(similarity)]
            if not len(near):
                continue
            own, n = hashes[starts[i] : starts[i] + sizes[i]], sizes2[near]
            begin = np.cumsum(n) - n
            theirs = hashes2[np.arange(n.sum()) + np.repeat(starts2[near] - begin, n)]
            same = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
            common = np.add.reduceat(same, begin, dtype=np.int64)
            linked = near[100 * common >= pct * (n + sizes[i] - common)]
            joined, first = np.unique(group2[linked], return_index=True)
            links += [(max(ids[i], other), min(ids[i], other)) for other in ids2[linked[first]].tolist()]
            group[np.isin(group, joined)] = group[i]
            group2[np.isin(group2, joined)] = group[i]
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})

    return rows


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    side = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_confirmed_pairs(round(100 * similarity)), "a long, b long")
    )


def near_duplicates(documents: DataFrame, similarity: float = 0.75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``similarity`` (whole per cent) or more.

    Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the smallest ``doc_id``
    that links lead to) and ``kept`` (whether that is the document itself).  Words are compared with
    A-Z in lower case.  A text of fewer than five words is one shingle.

    A null or blank text has an empty set and is linked with nothing.  Rows that share a ``doc_id``
    count as one document.  A row without ``doc_id`` is kept, and linked with nothing.  Other
    columns are ignored.
    """
    docs = documents.select("doc_id", "text")
    drawn = stored(sketches(docs), "sketches")
    full = drawn.filter("doc_id is not null and n_shingles > 0")
    folded = full.groupBy("digest").agg(F.min("doc_id").alias("same"))
    single = full.join(folded, F.expr("same = doc_id"), "left_semi").select("doc_id", "n_shingles", "sketch").dropDuplicates(["doc_id"])
    bands = REGISTERS // BAND_REGISTERS
    width = 2 * BAND_REGISTERS
    members = single.select(
        "doc_id",
        F.explode(F.expr(f"transform(sequence(0, {bands - 1}), i -> xxhash64(i, substring(sketch, i * {width} + 1, {width})))")).alias("bucket"),
    )
    shared = members.groupBy("bucket").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).filter("leader < last")
    together = stored(members.join(shared.select("bucket", "leader"), "bucket"), "buckets")
    followers = together.filter("doc_id > leader")
    pairs = followers.select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct()
    side = lambda c: single.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("sketch").alias(f"sketch_{c}"))
    likely = stored(
        pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_likely_pairs(similarity), "a long, b long"), "likely-pairs"
    )
    involved = together.select("doc_id").distinct()
    texts = stored(docs.join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "shared-texts")
    links = stored(_confirmed(likely, texts, similarity), "links")
    discard(likely)
    groups = connected_components(links)

    labelled = followers.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    apart = (
        labelled.groupBy("bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"))
        .filter("low < high")
        .select("bucket", F.ceil(F.col("size") / BLOCK).alias("blocks"))
    )
    dealt = (
        labelled.join(apart, "bucket")
        .withColumn("block", F.expr("pmod(xxhash64(doc_id, bucket), blocks)"))
        .join(single.select("doc_id", "sketch"), "doc_id")
        .join(texts, "doc_id")
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("other", "blocks")
    )
    more = stored(
        dealt.groupBy("bucket", "low", "high").applyInArrow(_links_in_block(similarity), "a long, b long").distinct(), "links"
    )
    discard(together, texts)
    groups = connected_components(links.unionByName(more))
    discard(links, more)

    same = full.select("doc_id", "digest").join(folded, "digest").select("doc_id", "same").distinct()
    placed = same.join(groups.withColumnRenamed("node", "same"), "same", "left").select(
        "doc_id", F.coalesce("component", "same").alias("component")
    )
    return (
        drawn.select("doc_id", "n_shingles")
        .join(placed, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.expr("doc_id = component_id"), F.lit(True)))
    )
