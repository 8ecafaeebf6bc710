"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote.  All but the last return the columns of
``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm.balanced_packing import balanced_sequences
from paytally.llm.decontamination import decontaminate
from paytally.llm.jobs import vocabulary_file
from paytally.llm.near_duplicates import near_duplicates
from paytally.llm.repetition import drop_repetitive
from paytally.llm.substring_dedup import dedup_substrings
from paytally.session import checkpoint_root


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves.

    Null, empty and blank texts are too short and go.  Repeated rows are judged alike.
    """
    return drop_repetitive(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Texts without words are like no other and stay, as do rows without an id.  Rows that share an id
    are one document: all stay or all go.
    """
    copies = near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*_all(docs))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out passages that an earlier document already has; the rest keeps its layout.

    Documents that lose all their words go.  Null and empty texts stay as they are.  A row without an
    id loses only what repeats within itself; rows that share an id each lose the same.
    """
    left = dedup_substrings(docs, carry=True, keep_layout=True).filter("n_removed = 0 or n_removed < n_words")
    columns = {c: F.col("carried")[c] for c in docs.columns if c not in ("doc_id", "text")}
    columns |= {"doc_id": F.col("doc_id"), "text": F.col("kept_text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.char_length("kept_text").cast(docs.schema["n_chars"].dataType)
    return left.select(*(columns[c].alias(c) for c in docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items.

    Null and empty texts hold none and stay.  Repeated rows are judged alike.
    """
    return decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences of nearly equal length.

    A null or empty text is packed as its end token alone, a repeated row once more.
    """
    return balanced_sequences(docs, vocabulary_file())


def _all(docs: DataFrame) -> list[Column]:
    """All columns, whatever their names hold."""
    return [docs[f"`{c.replace('`', '``')}`"] for c in docs.columns]


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each written and read again."""
    out = f"{checkpoint_root(spark)}/corpus/pipeline-{uuid.uuid4().hex[:12]}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
