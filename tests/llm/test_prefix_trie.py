"""The conversation trie against one built turn by turn; all chat turns are made up for the test."""

import hashlib
import random

import pytest

from paytally.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(rows, silent=()):
    turns = {c: [] for c in silent}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(own)) for c, own in turns.items()}
    members = {}
    for conv, own in whole.items():
        for depth in range(len(own) + 1):
            members.setdefault(own[:depth], []).append(conv)
    children = {node: [n for n in members if len(n) == len(node) + 1 and n[:-1] == node] for node in members}
    found = set()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(own) if whole[c] == node)
        found.add(
            (
                min(own),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(own),
                len(children[node]),
                sum(not children[n] for n in below),
                sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return found


def check(spark, rows, silent=()):
    ids = spark.createDataFrame([(c,) for c in silent], "conv_id long") if silent else None
    got = [tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), ids).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, silent)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_conversations(spark, seed):
    draw = random.Random(seed)
    rows = []
    for conv in range(120):
        for turn in range(draw.randrange(1, 15)):
            text = draw.choices(["é", "yes", None], [8, 2, 1])[0]  # mostly alike, so that beginnings are shared
            rows.append((conv * 700 - 5000, turn, "user" if turn % 2 == 0 else None, text, "x"))
    check(spark, rows, silent=[3, 4, -5000])


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "a", "x"),
        (1, 0, None, None, "x"),
        (1, 0, None, None, "x"),
        (2, None, "user", "a", "x"),
        (2, 0, "", "", "x"),
        (None, 0, "user", "a", "x"),
        (3, 5, "user", "a", "x"),
        (4, 5, "usera", "", "x"),
    ] + [(5, i, "user", "again", "x") for i in range(300)]
    check(spark, rows)
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
