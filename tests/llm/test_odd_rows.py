"""Every document operator takes odd and empty tables, and the pipeline runs through."""

import pytest

import corpus_pipeline
from paytally.llm.balanced_packing import balanced_sequences
from paytally.llm.best_fit_packing import packed_matrix
from paytally.llm.decontamination import contaminated_pairs, decontaminate
from paytally.llm.jobs import vocabulary_file
from paytally.llm.language_id import identify_language, sample_dictionaries
from paytally.llm.maxent import score_texts
from paytally.llm.near_duplicates import near_duplicates
from paytally.llm.repetition import repetition_rules
from paytally.llm.substring_dedup import dedup_substrings
from tests.llm.rows import documents, odd_documents, prose

BENCHMARK = "item_id long, text string"
ONE_ROW_EACH = {
    "substrings": dedup_substrings,
    "near-duplicates": near_duplicates,
    "repetition": repetition_rules,
    "scores": lambda docs: score_texts(docs, docs),
    "languages": lambda docs: identify_language(docs, sample_dictionaries(docs)),
}
OTHERS = {
    "balanced": lambda docs: balanced_sequences(docs, vocabulary_file()),
    "matrix": lambda docs: packed_matrix(docs, vocabulary_file()),
    "pairs": lambda docs: contaminated_pairs(docs, docs.sparkSession.createDataFrame([], BENCHMARK)),
    "clean": lambda docs: decontaminate(docs, docs.sparkSession.createDataFrame([], BENCHMARK)),
}


@pytest.mark.parametrize("name", [*ONE_ROW_EACH, *OTHERS])
def test_odd_and_empty_tables(spark, name):
    operator = (ONE_ROW_EACH | OTHERS)[name]
    docs = odd_documents(spark)
    rows = operator(docs).collect()
    if name in ONE_ROW_EACH:
        assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in docs.collect())
    assert operator(docs.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents(spark, scratch_dir):
    documents(spark).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], BENCHMARK).write.parquet(f"{scratch_dir}/benchmark.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).select("doc_id").distinct().collect()}
    assert {1, 4, 12, 20} <= packed and not packed & {2, 3, 6, 7, 8, 9, 10, 21, 27}


def test_pipeline_takes_odd_and_empty_tables(spark, scratch_dir):
    docs = odd_documents(spark).withColumnsRenamed({"row": "a-b", "kept": "my col"})
    docs = docs.unionByName(spark.createDataFrame([(None, prose(80, 70), "en", 1, "x", True)], docs.schema))
    spark.createDataFrame([], BENCHMARK).write.parquet(f"{scratch_dir}/benchmark.parquet")
    for name, table in (("odd", docs), ("empty", docs.limit(0))):
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            found = stage(spark, table, scratch_dir)
            assert number == len(corpus_pipeline.STAGES) - 1 or found.columns == docs.columns
            found.write.parquet(f"{scratch_dir}/{name}{number}")
            table = spark.read.parquet(f"{scratch_dir}/{name}{number}")
        assert (table.filter("doc_id is null").count() > 0) == (name == "odd") and (table.count() > 0) == (name == "odd")
