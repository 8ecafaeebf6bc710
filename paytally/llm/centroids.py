"""Exact k-means over dictionary-encoded vectors.

Components are whole numbers.  Every two neighbouring dimensions form a block, and each block has a
dictionary of its distinct subvectors; a vector is stored as one code per block.  In each round the
squared distances of all dictionary entries to all centroids are computed once.  A vector's distance
is the sum of its blocks' partial distances, looked up by code, and new centroids come from how often
each code occurs in a cluster.  All arithmetic is exact, so results depend on no order or partition.

A dictionary holds the most frequent subvectors of its block, up to a fixed number.  A vector with any
other subvector is stored plainly and compared with the centroids directly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytally.llm.storage import stored

MOST_ENTRIES = 4096  # in the dictionary of a block


@dataclass
class Dictionaries:
    """The sorted packed subvectors of each block."""

    keys: list[np.ndarray]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A code per vector and block, and which vectors have all their subvectors in the dictionaries."""
        codes, known = np.zeros((len(vectors), len(self.keys)), np.uint16), np.ones(len(vectors), bool)
        for block, (keys, own) in enumerate(zip(self.keys, _packed(vectors).T)):
            codes[:, block] = at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            known &= keys[at] == own
        return codes, known

    def entries(self) -> list[np.ndarray]:
        """The two components of each subvector."""
        high = [(keys + (1 << 31)) >> 32 for keys in self.keys]
        return [np.stack([h, keys - (h << 32)], 1) for h, keys in zip(high, self.keys)]


@dataclass
class Distances:
    """Centroids, and the partial distances of all dictionary entries to them."""

    centroids: np.ndarray
    partial: list[np.ndarray]

    def nearest(self, codes: np.ndarray, plain: np.ndarray, is_plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cluster and squared distance of each vector; the smaller cluster wins a tie."""
        total = np.zeros((len(codes), len(self.centroids)), np.int64)
        for block, partial in enumerate(self.partial):
            total += partial[codes[:, block]]
        if len(plain):
            total[is_plain] = np.stack([((plain - c) ** 2).sum(1) for c in self.centroids], 1)
        cluster = total.argmin(1)
        return cluster, total[np.arange(len(total)), cluster]


def _packed(vectors: np.ndarray) -> np.ndarray:
    """Both components of each block as one number."""
    return (vectors[:, 0::2] << 32) + vectors[:, 1::2]


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as rows, with a zero at the end if their length is odd."""
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)
    return np.pad(vectors, ((0, 0), (0, dimensions % 2)))


def build_dictionaries(vectors: DataFrame, dimensions: int) -> Dictionaries:
    """The most frequent subvectors of each block of the column ``vector``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, own in enumerate(_packed(_matrix(batch.column(0), dimensions)).T):
                keys, n = np.unique(own, return_counts=True)
                yield pa.record_batch({"block": np.full(len(keys), block, np.int32), "key": keys, "n": n})

    counts = vectors.select("vector").mapInArrow(rows, "block int, key long, n long").groupBy("block", "key").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("block").orderBy(F.desc("n"), "key"))
    found = counts.withColumn("rank", rank).filter(F.col("rank") <= MOST_ENTRIES).select("block", "key").toArrow()
    block, key = found["block"].to_numpy(), found["key"].to_numpy()
    return Dictionaries([np.sort(key[block == b]) for b in range((dimensions + 1) // 2)])


def encode_vectors(vectors: DataFrame, dictionaries: Dictionaries, dimensions: int) -> DataFrame:
    """``vec_id``, ``codes`` and, where a dictionary lacks a subvector, the ``plain`` vector."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, known = dictionaries.encode(_matrix(batch.column(1), dimensions))
            plain = pa.array(np.where(known, None, np.arange(len(known))), pa.int64())
            yield pa.record_batch(
                {"vec_id": batch.column(0), "codes": pa.array([c.tobytes() for c in codes], pa.binary()), "plain": batch.column(1).take(plain)}
            )

    return vectors.select("vec_id", "vector").mapInArrow(rows, "vec_id long, codes binary, plain array<long>")


def _assigned(batches: Iterator[pa.RecordBatch], distances: Distances, dimensions: int) -> Iterator[tuple]:
    """Each batch with its codes, its plain vectors, where these are, and the clusters and distances."""
    for batch in batches:
        if len(batch):
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint16).reshape(len(batch), -1)
            is_plain = batch.column("plain").is_valid().to_numpy(zero_copy_only=False)
            plain = _matrix(batch.column("plain").filter(pa.array(is_plain)), dimensions)
            yield batch, codes, plain, is_plain, *distances.nearest(codes, plain, is_plain)


def _summaries(encoded: DataFrame, dictionaries: Dictionaries, distances: Distances, dimensions: int) -> dict[int, tuple[int, list[int], int]]:
    """Size, sum of vectors and sum of distances of each cluster that has vectors."""
    clusters, entries = len(distances.centroids), dictionaries.entries()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = [np.zeros(clusters * len(e), np.int64) for e in entries]
        size, inertia = np.zeros(clusters, np.int64), [0] * clusters
        sums = np.zeros((clusters, 2 * len(entries)), np.int64)
        for _, codes, plain, is_plain, cluster, distance in _assigned(batches, distances, dimensions):
            size += np.bincount(cluster, minlength=clusters)
            np.add.at(sums, cluster[is_plain], plain)
            coded = ~is_plain
            for block, e in enumerate(entries):
                used[block] += np.bincount(cluster[coded] * len(e) + codes[coded, block], minlength=clusters * len(e))
            for c in np.unique(cluster).tolist():
                own = distance[cluster == c]
                inertia[c] += (int((own >> 32).sum()) << 32) + int((own & 0xFFFFFFFF).sum())
        for block, e in enumerate(entries):
            sums[:, 2 * block : 2 * block + 2] += used[block].reshape(clusters, -1) @ e
        for c in np.nonzero(size)[0].tolist():
            values = [int(size[c]), inertia[c], *sums[c].tolist()]
            yield pa.record_batch(
                {
                    "cluster": np.full(len(values), c, np.int32),
                    "place": np.arange(len(values), dtype=np.int32),
                    "value": pa.array([Decimal(v) for v in values], pa.decimal128(38, 0)),
                }
            )

    totals = encoded.mapInArrow(rows, "cluster int, place int, value decimal(38,0)").groupBy("cluster", "place").agg(F.sum("value").alias("value"))
    found: dict[int, dict[int, int]] = {}
    for row in totals.collect():
        found.setdefault(row["cluster"], {})[row["place"]] = int(row["value"])
    return {c: (v[0], [v[i + 2] for i in range(len(v) - 2)], v[1]) for c, v in found.items()}


def cluster_vectors(vectors: DataFrame, dimensions: int = 64, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> DataFrame:
    """Cluster ``vectors`` (``vec_id``, ``embedding``) by k-means on components ``floor(scale * x)``.

    The first centroids are the vectors whose ids have the least SHA-256 of ``seed:vec_id``.  Every
    round assigns each vector to the nearest centroid, the smaller number in a tie, and moves each
    centroid that has vectors to the rounded-down mean of them.  Vectors are assigned once more at the end.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (sums
    of it over the cluster and over all; null beyond 64 bits) and ``centroid``.

    Vectors of another length or with a null, infinite or undefined component are left out, as are those
    with a component so large that a distance could exceed 64 bits (2.9 million for 64 dimensions).
    Repeated rows count each.  A vector without an id is assigned but never a first centroid.  With
    fewer vectors than ``clusters`` there are fewer centroids.  Other columns are ignored.
    """
    largest = math.isqrt((1 << 61) // dimensions)
    usable = (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: F.abs(scale * x.cast("double")) < largest)
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    kept = vectors.select("vec_id", "embedding").filter(usable).select("vec_id", whole.alias("vector"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.filter("vec_id is not null").orderBy(draw, "vec_id", "vector").limit(clusters).select("vector").collect()
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not first:
        return vectors.sparkSession.createDataFrame([], schema)

    dictionaries = build_dictionaries(kept, dimensions)
    entries = dictionaries.entries()
    encoded = stored(encode_vectors(kept, dictionaries, dimensions), "encoded-vectors")

    def measured(centroids: np.ndarray) -> Distances:
        blocks = centroids.reshape(len(centroids), -1, 2)
        return Distances(centroids, [((e[:, None, :] - blocks[None, :, b]) ** 2).sum(2) for b, e in enumerate(entries)])

    distances = measured(np.pad(np.array([row["vector"] for row in first], np.int64), ((0, 0), (0, dimensions % 2))))
    for _ in range(rounds):
        centroids = distances.centroids.copy()
        for c, (size, sums, _inertia) in _summaries(encoded, dictionaries, distances, dimensions).items():
            centroids[c] = [total // size for total in sums]
        distances = measured(centroids)
    inertia = {c: total for c, (_, _, total) in _summaries(encoded, dictionaries, distances, dimensions).items()}
    fits = lambda total: total if total < 1 << 63 else None
    own = pa.array([fits(inertia.get(c, 0)) for c in range(len(first))], pa.int64())
    everything = pa.scalar(fits(sum(inertia.values())), pa.int64())
    places = pa.array(distances.centroids[:, :dimensions].tolist(), pa.list_(pa.int64()))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _, _, cluster, distance in _assigned(batches, distances, dimensions):
            at = pa.array(cluster)
            yield pa.record_batch(
                {
                    "vec_id": batch.column("vec_id"),
                    "cluster": pa.array(cluster, pa.int32()),
                    "distance": distance,
                    "cluster_inertia": own.take(at),
                    "inertia": pa.repeat(everything, len(batch)),
                    "centroid": places.take(at),
                }
            )

    return encoded.mapInArrow(rows, schema)
