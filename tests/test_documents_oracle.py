"""Document-table jobs against their DuckDB statements, on the small tables."""

from __future__ import annotations

import os

import pytest

from termweave.jobs import documents as J
from tests.conftest import assert_same_rows, data_root, duck, rows_of_duck, rows_of_spark

CASES = [
    (J.tokenize_documents, J.TOKENIZE_SQL),
    (J.doc_word_count, J.DOC_WORD_COUNT_SQL),
    (J.term_frequency, J.TERM_FREQUENCY_SQL),
    (J.document_frequency_job, J.DOCUMENT_FREQUENCY_SQL),
    (J.corpus_size_job, J.CORPUS_SIZE_SQL),
    (J.idf_job, J.IDF_SQL),
    (J.tfidf, J.TFIDF_SQL),
    (J.tfidf_given_n, J.TFIDF_GIVEN_N_SQL),
    (J.inverted_index_job, J.INVERTED_INDEX_SQL),
    (J.collection_vocabulary, J.COLLECTION_VOCABULARY_SQL),
    (J.document_lengths, J.DOCUMENT_LENGTHS_SQL),
    (J.control_totals, J.CONTROL_TOTALS_SQL),
    (J.top_terms_per_document, J.TOP_TERMS_PER_DOCUMENT_SQL),
    (J.top_terms_by_df, J.TOP_TERMS_BY_DF_SQL),
    (J.frequent_terms, J.FREQUENT_TERMS_SQL),
    (J.hapax_terms, J.HAPAX_TERMS_SQL),
    (J.document_vector_norms, J.DOCUMENT_VECTOR_NORMS_SQL),
    (J.case_variant_terms, J.CASE_VARIANT_TERMS_SQL),
    (J.tfidf_per_language, J.TFIDF_PER_LANGUAGE_SQL),
    (J.tfidf_per_source, J.TFIDF_PER_SOURCE_SQL),
    (J.tfidf_conversations, J.TFIDF_CONVERSATIONS_SQL),
    (J.ranked_postings_job, J.RANKED_POSTINGS_SQL),
]

TABLES = ["documents", "conversations"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    con = duck(data_dir, TABLES)
    assert_same_rows(rows_of_spark(job(spark, data_dir)), rows_of_duck(con, sql))


def test_control_totals_small_table(spark):
    row = J.control_totals(spark, os.path.join(data_root(), "sf0.001")).collect()[0]
    assert tuple(row) == (200, 75, 174, 92334, 52479, 24422, 236, 190)


def test_control_totals_split_the_texts_once(spark):
    plan = J.control_totals(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Generate explode(regexp_extract_all") == 1
