"""Language identification by compression.

Each language has a zstandard dictionary of raw text.  A text belongs to the language whose
dictionary compresses it best; the lead over the second best says how sure that is.  Only letters
count, in lower case.  Texts are compressed in short pieces, so that the dictionary matters
throughout and not only at their start.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm.words import slices

PIECE_BYTES = 1024
_NO_LETTERS = re.compile(r"[\W\d_]+")


def _letters(text: str) -> bytes:
    """The words of a text in lower case, without digits and signs; nothing if there is no letter."""
    words = _NO_LETTERS.sub(" ", text).strip().lower()
    return words.encode("utf-8", "surrogatepass") if any(map(str.isalpha, words)) else b""  # other numbers also count as word characters


def sample_dictionaries(labelled: DataFrame, snippets: int = 400, snippet_chars: int = 300) -> dict[str, bytes]:
    """Raw dictionary content per language from rows of (``doc_id``, ``text``, ``lang``).

    All rows are dealt into ``snippets`` lots per language, and each lot gives a stretch of up to
    ``snippet_chars`` from the middle of one text.  A dictionary thus holds at most
    ``snippets * snippet_chars`` characters at any size of the corpus.  Rows with nulls are left out.  The languages with
    most rows come first.
    """
    rows = labelled.filter("doc_id is not null and lang is not null and text is not null").withColumn("draw", F.xxhash64("doc_id"))
    lot = F.pmod("draw", F.lit(snippets)).alias("lot")
    chosen = rows.groupBy("lang", lot).agg(F.min("draw").alias("draw"), F.count("*").alias("n")).drop("lot")
    middle = F.expr(f"substring(text, greatest(1, cast((char_length(text) - {snippet_chars}) / 2 as int)), {snippet_chars})")
    drawn = (
        rows.join(F.broadcast(chosen), ["lang", "draw"]).groupBy("lang", "draw", "n").agg(F.min(middle).alias("snippet")).collect()
    )
    snippets_of: dict[str, list[str]] = {}
    weight: dict[str, int] = {}
    for row in sorted(drawn, key=lambda r: r["draw"]):
        snippets_of.setdefault(row["lang"], []).append(row["snippet"])
        weight[row["lang"]] = weight.get(row["lang"], 0) + row["n"]
    order = sorted(weight, key=lambda lang: (-weight[lang], lang))
    return {lang: b"\n".join(map(_letters, snippets_of[lang])) for lang in order}


def _rows(dictionaries: dict[str, bytes], level: int, least_lead: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = []
        for rank, (lang, content) in enumerate(dictionaries.items()):
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=level)
            coders.append((rank, lang, zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False).compress))
        for batch in batches:
            for a, b in slices(batch.column(1)):
                langs, scores = [], []
                for text in batch.column(1)[a:b].to_pylist():
                    raw = _letters(text or "")
                    if not coders or not raw:
                        langs.append("und")
                        scores.append(0.0)
                        continue
                    pieces = [raw[i : i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]
                    sizes = sorted((sum(len(code(p)) for p in pieces), rank, lang) for rank, lang, code in coders)
                    langs.append(sizes[0][2])
                    scores.append(1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column(0)[a:b],
                        "lang_pred": pa.array(langs, pa.string()),
                        "score": pa.array(scores, pa.float64()),
                        "accepted": pa.array([s >= least_lead for s in scores], pa.bool_()),
                    }
                )

    return rows


def identify_language(
    documents: DataFrame, dictionaries: dict[str, bytes], level: int = 5, least_lead: float = 0.01
) -> DataFrame:
    """Predict the language of each whole text.

    Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1: how much smaller the best size is than the
    second) and ``accepted`` (false if the lead is under ``least_lead``).  ``lang_pred`` is ``und``,
    with score 0, if the text is null or has no letter.  Equal sizes go to the language that
    comes first in ``dictionaries``.  Repeated rows are judged alike.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _rows(dictionaries, level, least_lead), "doc_id long, lang_pred string, score double, accepted boolean"
    )
