"""Corpus jobs over a folder of source tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm.balanced_packing import balanced_sequences
from paytally.llm.best_fit_packing import packed_matrix
from paytally.llm.centroids import cluster_vectors
from paytally.llm.decontamination import contaminated_pairs
from paytally.llm.language_id import identify_language, sample_dictionaries
from paytally.llm.line_quality import score_lines, train_line_model
from paytally.llm.maxent import score_texts
from paytally.llm.near_duplicates import near_duplicates
from paytally.llm.repetition import repetition_rules
from paytally.llm.substring_dedup import dedup_substrings


def vocabulary_file() -> str:
    """The tokenizer file of the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document as repeats of earlier text, with a digest of the rest."""
    left = dedup_substrings(_documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of a token-id matrix with segment lengths and position resets."""
    return packed_matrix(_documents(spark, folder), vocabulary_file())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and which document of it stays."""
    return near_duplicates(_documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Length and repetition measures of each document, and whether it is kept."""
    return repetition_rules(_documents(spark, folder))


def balanced_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in nearly equal training sequences."""
    pieces = balanced_sequences(_documents(spark, folder), vocabulary_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model learned from four fifths of them."""
    documents = _documents(spark, folder)
    scores = score_texts(documents, documents.filter(_fold(5) != 1))
    return scores.select("doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold half of a benchmark item or more, with the item and its coverage."""
    return contaminated_pairs(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document, learned from three quarters of the labelled ones."""
    documents = _documents(spark, folder)
    dictionaries = sample_dictionaries(documents.filter(_fold(4) != 2))
    found = identify_language(documents.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def line_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document by its lines, learned from four fifths of the labelled ones."""
    documents = _documents(spark, folder)
    model = train_line_model(documents, spark.read.parquet(f"{folder}/labels.parquet").filter(_fold(5) != 0))
    scores = score_lines(documents, model)
    predicted = F.when(F.col("score") >= 0.3, 1).otherwise(0)
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", predicted.alias("predicted"), "n_lines", "bad_lines")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its cluster and distance, and a digest of the cluster's centroid."""
    found = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
