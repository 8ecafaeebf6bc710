"""K-means over encoded vectors against plain whole-number arithmetic."""

import hashlib
import math
import random

import pytest

from paytally.llm import centroids
from paytally.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def expected(vectors, clusters, rounds, scale=64):
    whole = {i: [math.floor(scale * x) for x in v] for i, v in vectors.items()}
    order = sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    places = [whole[i] for i in order[:clusters]]
    for turn in range(rounds + 1):
        found = {}
        for i, v in whole.items():
            found[i] = min((sum((a - b) ** 2 for a, b in zip(v, p)), c) for c, p in enumerate(places))
        for c in range(len(places)) if turn < rounds else []:
            own = [whole[i] for i, (_, at) in found.items() if at == c]
            places[c] = [sum(x) // len(own) for x in zip(*own)] if own else places[c]
    inertia = {c: sum(d for d, at in found.values() if at == c) for c in range(len(places))}
    total = sum(inertia.values())
    return {i: (c, d, inertia[c], total, places[c]) for i, (d, c) in found.items()}


@pytest.mark.parametrize(("dimensions", "most_entries"), [(64, 4096), (5, 4096), (6, 7)])
def test_equals_plain_arithmetic(spark, monkeypatch, dimensions, most_entries):
    monkeypatch.setattr(centroids, "MOST_ENTRIES", most_entries)  # a small dictionary leaves many vectors plain
    draw = random.Random(dimensions)
    vectors = {i: [draw.randrange(-128, 128) / 128 for _ in range(dimensions)] for i in range(150)}
    vectors |= {200 + i: vectors[0] for i in range(60)}  # copies, so ties
    vectors[300] = [20_000.0] * dimensions
    odd = [(400, None, "x"), (401, [1.0], "x"), (402, [None] * dimensions, "x"), (403, [math.nan] * dimensions, "x"), (404, [math.inf] * dimensions, "x")]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()] + odd, SCHEMA).repartition(5)
    rows = cluster_vectors(table, dimensions, clusters=7, rounds=3).collect()
    got = {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) for r in rows}
    assert len(rows) == len(got) and got == expected(vectors, 7, 3)


def test_few_repeated_and_no_vectors(spark):
    rows = [(1, [0.5, 0.5], "x"), (1, [0.5, 0.5], "x"), (None, [0.0, 0.0], "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    # Two equal centroids: the first takes all and moves to the mean, so the copies then choose the second.
    found = cluster_vectors(table, 2, clusters=16).collect()
    assert sorted((str(r.vec_id), r.cluster, r.distance) for r in found) == [("1", 1, 0), ("1", 1, 0), ("None", 0, 0)]
    assert cluster_vectors(table.limit(0), 2).count() == 0
