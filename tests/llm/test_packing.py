"""Token ids against the reference tokenizer, and exact round trips of both packings."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from paytally.llm.balanced_packing import balanced_sequences, pack_balanced
from paytally.llm.best_fit_packing import pack_best_fit, packed_matrix
from paytally.llm.jobs import vocabulary_file
from paytally.llm.tokens import encode
from tests.llm.rows import documents, texts


def test_ids_equal_the_plain_tokenizer():
    plain = Tokenizer.from_file(vocabulary_file())
    assert encode("x<|endoftext|>", vocabulary_file())[-1] == 50256
    odd = ["<|endoftext|> x", " " * 20_000 + "x", "\n\n \t x  y", "日本語 テキスト", "😀 1234's", "a\x00b", "a" * 5000]
    for text in [t for t in texts().values() if t] + odd:
        assert encode(text, vocabulary_file()) == plain.encode(text, add_special_tokens=False).ids


def expected_ids(end):
    return {d: encode(t, vocabulary_file()) + [end] for d, t in texts().items()}


def test_balanced_sequences_hold_every_id_once(spark):
    rows = balanced_sequences(documents(spark), vocabulary_file(), capacity=256, longest_piece=100).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        pieces[r.doc_id].append((r.start, ids))
        places[r.sequence_id].append((r.offset, r.length))
    assert {d: sum((p[1] for p in sorted(own)), []) for d, own in pieces.items()} == expected_ids(1)
    for own in places.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_matrix_rows_hold_every_id_once(spark):
    pieces = defaultdict(list)
    for r in packed_matrix(documents(spark), vocabulary_file(), width=256, pad_id=7).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == 256 and set(ids[r.cumulative_lengths[-1] :]) <= {7}
        assert r.position_resets[: len(r.segments)] == r.cumulative_lengths[:-1]
        for segment, a, b in zip(r.segments, r.cumulative_lengths, r.cumulative_lengths[1:]):
            pieces[segment.doc_id].append((segment.start, ids[a:b]))
    assert {d: sum((p[1] for p in sorted(own)), []) for d, own in pieces.items()} == expected_ids(50256)


def test_packings_waste_little():
    draw = random.Random(2)
    sizes = [draw.randint(1, 300) for _ in range(2000)]
    for pack, share in ((pack_balanced, 0.98), (pack_best_fit, 0.99)):
        windows = pack(sizes, 1000)
        assert sorted(i for w in windows for i in w) == list(range(2000))
        assert max(sum(sizes[i] for i in w) for w in windows) <= 1000
        assert sum(sizes) >= share * 1000 * len(windows)


def test_best_fit_matches_a_plain_search():
    draw = random.Random(4)
    for _ in range(50):
        sizes = [draw.randint(1, 64) for _ in range(60)]
        rooms = []
        for size in sorted(sizes, reverse=True):
            fitting = [r for r in rooms if r >= size]
            room = min(fitting) if fitting else 64
            if fitting:
                rooms.remove(room)
            rooms.append(room - size)
        assert sorted(64 - sum(sizes[i] for i in w) for w in pack_best_fit(sizes, 64)) == sorted(rooms)
