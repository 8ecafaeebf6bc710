"""Line labels: probabilities against all labellings, and documents that were not learned from."""

import itertools

import numpy as np
import pyarrow as pa

from paytally.llm.line_quality import MEASURES, LineModel, _features, read_lines, score_lines, train_line_model
from tests.llm.rows import odd_documents, prose


def test_probabilities_equal_a_sum_over_all_labellings():
    draw = np.random.default_rng(1)
    sizes = [1, 4, 3, 7, 1]
    first = np.zeros(sum(sizes), bool)
    first[np.cumsum(sizes) - sizes] = True
    measures = draw.normal(size=(len(first), MEASURES)).astype(np.float32)
    model = LineModel(draw.normal(size=3 * MEASURES + 3) / 2, draw.normal(size=(2, 2)))
    goodness, at, expected = _features(measures, first) @ model.weights, 0, []
    for size in sizes:
        total, good = 0.0, np.zeros(size)
        for labels in itertools.product((0, 1), repeat=size):
            weight = np.exp(goodness[at : at + size] @ np.array(labels) + sum(model.follows[a, b] for a, b in zip(labels, labels[1:])))
            total, good = total + weight, good + weight * np.array(labels)
        expected, at = [*expected, *(good / total)], at + size
    assert np.allclose(model.good(measures, first), expected)


def test_lines_of_odd_texts():
    lines = read_lines(pa.array(["a b\n\n c\n", None, "", "\n", "x", "\n\ny y\nz"]).slice(0))
    assert list(zip(lines.owner.tolist(), lines.number.tolist())) == [(0, 0), (0, 2), (1, 0), (2, 0), (3, 1), (4, 0), (5, 2), (5, 3)]
    assert lines.first.tolist() == [True, False, True, True, True, True, True, False]


def _noisy(seed: int) -> str:
    return "\n".join(" ".join(w + "$$$" for w in prose(seed * 9 + i, 12).split()) for i in range(4))


def _clean(seed: int) -> str:
    return "\n".join(prose(seed * 9 + i, 12).capitalize() + "." for i in range(4))


def test_held_out_documents_and_bad_lines(spark):
    texts = {i: (_clean if i % 3 else _noisy)(i) for i in range(300)}
    texts[1000] = f"{_clean(1000)}\n\n{_noisy(1000)}\n{_noisy(1001)}"
    documents = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(5, None), (None, 1), (7, 9)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in score_lines(documents, train_line_model(documents, labels)).collect()}
    assert len(rows) == len(texts)
    assert all((rows[i].score >= 0.5) == (i % 3 > 0) for i in range(200, 300))
    assert rows[1000].n_lines == 12 and rows[1000].bad_lines == [5, 6, 7, 8, 9, 10, 11, 12]


def test_odd_rows_and_no_labels(spark):
    documents = odd_documents(spark)
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = score_lines(documents, train_line_model(documents, none)).collect()
    assert len(rows) == documents.count() and all(r.score == 0.5 for r in rows)
    model = train_line_model(documents, spark.createDataFrame([(1, 1), (6, 0)], "doc_id long, quality int"))
    rows = score_lines(documents, model).collect()
    assert len(rows) == documents.count() and all(0 <= r.score <= 1 for r in rows)
    assert score_lines(documents.limit(0), model).count() == 0
