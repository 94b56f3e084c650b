"""The named corpus queries over whole tables: columns in their order, and a row for every document."""

import pytest

import corpus_pipeline
from lakeloom.llm import queries

COLUMNS = {
    queries.token_files_query: "doc_id start n_tokens ids_crc32",
    queries.language_query: "doc_id held_out lang_pred score",
    queries.mix_query: "doc_id size source_size target taken",
    queries.near_duplicates_query: "doc_id fingerprint component_id",
    queries.quality_query: "doc_id score kept",
    queries.ratio_query: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    queries.similar_documents_query: "doc_id n_shingles component_id",
}


@pytest.mark.parametrize("query", COLUMNS, ids=lambda q: q.__name__)
def test_each_document_has_a_row(spark, sf0001, query):
    found = query(spark, sf0001)
    wanted = COLUMNS[query].split()
    assert found.columns[: len(wanted)] == wanted
    ids = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id")
    assert found.count() == ids.count() and found.join(ids, "doc_id", "left_anti").isEmpty()


def test_packed_pieces_and_searches(spark, sf0001):
    packed = queries.packing_query(spark, sf0001)
    assert packed.columns[:7] == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] and not packed.isEmpty()
    found = queries.top_k_query(spark, sf0001)
    assert found.columns[:4] == ["query_id", "rank", "vec_id", "score"] and found.where("rank > 5").isEmpty() and not found.isEmpty()


def test_pipeline_runs_over_a_folder(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    assert not packed.isEmpty() and packed.where("length <= 0 or offset + length > 4096").isEmpty()
