"""Substring deduplication and near-duplicates against brute force."""

import random

import pytest

from paytally.llm.components import connected_components
from paytally.llm.near_duplicates import near_duplicates
from paytally.llm.substring_dedup import dedup_substrings
from tests.llm.rows import documents, prose, texts


def words(text):
    return (text or "").encode().split()


@pytest.mark.parametrize("width", [20, 6])
def test_repeated_windows_are_removed(spark, width):
    seen, expected = set(), {}
    for doc_id, text in sorted(texts().items()):
        own = words(text)
        gone = [False] * len(own)
        for i in range(len(own) - width + 1):
            window = tuple(own[i : i + width])
            if window in seen:
                gone[i : i + width] = [True] * width
            seen.add(window)
        expected[doc_id] = (len(own), sum(gone), b" ".join(w for w, g in zip(own, gone) if not g).decode())
    rows = dedup_substrings(documents(spark), width).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == expected
    assert all(sum(s.length for s in r.repeats) == r.n_removed and all(s.length >= width for s in r.repeats) for r in rows)


def test_layout_and_other_columns_can_be_kept(spark):
    rows = {r.doc_id: r for r in dedup_substrings(documents(spark), carry=True, keep_layout=True).collect()}
    assert rows[16].kept_text == texts()[16] and rows[7].kept_text is None
    assert rows[16].carried.lang == "en" and rows[16].carried.n_words == "x"


def test_near_duplicates_match_pairwise_comparison(spark):
    sets = {}
    for doc_id, text in texts().items():
        own = [bytes(c + 32 if 65 <= c <= 90 else c for c in w) for w in words(text)]
        sets[doc_id] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents(spark)).collect()}
    assert got == {d: (len(sets[d]), group[d], group[d] == d) for d in sets}
    assert group[27] == 20  # the chain holds together


def test_components_of_random_graphs(spark):
    draw = random.Random(5)
    edges = [(draw.randrange(200), draw.randrange(200)) for _ in range(120)] + [(300 + i, 301 + i) for i in range(40)]
    group = {n: n for e in edges if e[0] != e[1] for n in e}
    for a, b in edges:
        if a != b:
            low, high = sorted((group[a], group[b]))
            group = {n: low if g == high else g for n, g in group.items()}
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len(group) and {r.node: r.component for r in got} == group


def test_layout_stays_around_removed_passages(spark):
    again = prose(70, 30)
    rows = [(1, again), (2, f"def f():\n    return 1\n\n{again}\n\n  last  line\n"), (3, f"one\n\ttwo {again} three\n"), (4, f" {again}\n")]
    left = dedup_substrings(spark.createDataFrame(rows, "doc_id long, text string"), keep_layout=True)
    kept = {r.doc_id: r.kept_text for r in left.collect()}
    assert kept == {1: again, 2: "def f():\n    return 1\n\n  last  line\n", 3: "one\n\ttwo three\n", 4: ""}
