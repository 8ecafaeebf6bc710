"""Suffix-array repeats against a search of all pairs of positions."""

import random

import numpy as np
import pyarrow as pa

from paytally.llm.repetition import drop_repetitive, repeated_spans, repetition_rules
from paytally.llm.words import hash_words
from tests.llm.rows import documents, prose


def longest_repeats(words, least):
    found = {}
    for i in range(len(words)):
        best = 0
        for j in range(len(words)):
            n = 0
            while i != j and max(i, j) + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            best = max(best, n)
        if best >= least:
            found[i] = best
    return found


def test_repeats_match_brute_force():
    draw = random.Random(3)
    texts = [" ".join(draw.choices("abc", k=draw.randint(0, 50))) for _ in range(150)] + ["a " * 40, None, ""]
    words = hash_words(pa.array(texts))
    for least in (2, 3, 5, 10):
        starts, lengths = repeated_spans(words, least)
        text = np.searchsorted(words.bounds, starts, side="right") - 1
        for i, own in enumerate(texts):
            got = dict(zip((starts[text == i] - words.bounds[i]).tolist(), lengths[text == i].tolist()))
            assert got == longest_repeats((own or "").split(), least)


def test_measures_and_verdicts(spark):
    twice = prose(8, 60)
    rows = [(1, twice), (2, f"{twice} {twice}"), (3, "a ## b\n\na ## b\n"), (4, None), (5, prose(9, 30) + " " + prose(10, 300) + " " + prose(9, 30))]
    got = {r.doc_id: r for r in repetition_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].kept and got[5].kept and got[5].longest_repeat == 30
    assert not got[2].kept and got[2].longest_repeat == 60 and got[2].repeat_covered == 1
    assert (got[3].n_words, got[3].word_chars, got[3].n_symbols, got[3].n_dup_lines, got[3].n_repeat_words) == (6, 8, 4, 1, 6)
    assert got[4].base_failed and got[4].n_words == 0


def test_filter_keeps_rows_whole(spark):
    docs = documents(spark)
    kept = {r.doc_id for r in repetition_rules(docs).filter("kept").collect()}
    left = drop_repetitive(docs)
    assert left.schema == docs.schema and set(left.collect()) == {r for r in docs.collect() if r.doc_id in kept}
