"""Language scores and language identification against exact counts and held-out texts."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from paytally.llm.language_id import identify_language, sample_dictionaries
from paytally.llm.maxent import score_texts
from tests.llm.rows import documents, prose, texts

ALPHABETS = {"north": "aeiklmnp", "south": "orstuvwz"}


def two_languages(spark):
    """Invented texts in two made-up languages of 200 words each that share no letters."""
    words = {lang: [prose(i, 3, letters).replace(" ", "") for i in range(200)] for lang, letters in ALPHABETS.items()}
    rows = []
    for i in range(300):
        lang = ("north", "south")[i % 2]
        rows.append((i, " ".join(random.Random(i).choices(words[lang], k=12 + i % 50)), lang))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_base_scores_are_exact_for_any_share_of_frequent_tokens(spark):
    tokens = {d: [w.lower() for w in (t or "").encode().split()] + [None] for d, t in texts().items()}
    counts = Counter(t for d, own in tokens.items() if d % 2 for t in own)
    total, room = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    docs = documents(spark)
    for most_frequent in (5, 1_000_000):
        rows = {r.doc_id: r for r in score_texts(docs, docs.filter("doc_id % 2 = 1"), most_frequent=most_frequent).collect()}
        for doc_id, own in tokens.items():
            r = rows[doc_id]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
            assert math.isclose(r.base_score, sum(math.log10((counts[t] + 0.5) / room) for t in own), rel_tol=1e-9)


def test_model_beats_single_token_counts_on_held_out_texts(spark):
    docs = two_languages(spark)
    docs = docs.withColumn("text", F.concat_ws(" ", *["text"] * 3))
    sums = score_texts(docs, docs.filter("doc_id % 5 <> 0")).filter("doc_id % 5 = 0").agg(F.sum("base_score"), F.sum("score")).first()
    assert sums[1] > sums[0]


def test_held_out_languages_are_found(spark):
    docs = two_languages(spark)
    dictionaries = sample_dictionaries(docs.filter("doc_id % 5 <> 0"))
    assert set(dictionaries) == set(ALPHABETS)
    found = identify_language(docs.drop("lang"), dictionaries).join(docs.select("doc_id", "lang"), "doc_id").filter("doc_id % 5 = 0")
    assert found.filter("lang = lang_pred").count() >= 0.98 * found.count()
    none = spark.createDataFrame([(1, None), (2, ""), (3, "12 !? 34"), (4, "½ ²"), (5, "① ②")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in identify_language(none, dictionaries).collect()} == {("und", 0.0)}


def test_word_order_counts_even_in_short_texts(spark):
    """Made-up sentences of eight words in a fixed order, against the same words shuffled."""
    words = [prose(i, 3).replace(" ", "") for i in range(400)]
    lines = [words[i : i + 8] for i in range(0, 400, 8)]
    training = spark.createDataFrame([(i, " ".join(lines[i % 50])) for i in range(2000)], "doc_id long, text string")
    rows = [(i, " ".join(line)) for i, line in enumerate(lines)]
    rows += [(100 + i, " ".join(random.Random(i).sample(line, 8))) for i, line in enumerate(lines)]
    scores = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), training).collect()}
    fluent, shuffled = (sum(scores[first + i].score for i in range(50)) for first in (0, 100))
    assert fluent > shuffled + 50 * 8 * 0.3
