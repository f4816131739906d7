"""Search jobs against their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from termweave.jobs import search as J
from tests.conftest import assert_same_ranking, assert_same_rows, data_root, duck, rows_of_duck, rows_of_spark

TABLES = ["search_queries", "documents", "corpus_files", "corpus_lines"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(J.search_boolean_and, J.SEARCH_BOOLEAN_AND_SQL),
                                     (J.query_term_statistics, J.QUERY_TERM_STATISTICS_SQL)],
                         ids=["search_boolean_and", "query_term_statistics"])
def test_job_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    con = duck(data_dir, TABLES)
    assert_same_rows(rows_of_spark(job(spark, data_dir)), rows_of_duck(con, sql))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,item", [(J.search_top_documents, J.SEARCH_TOP_DOCUMENTS_SQL, 2),
                                          (J.search_file_corpus, J.SEARCH_FILE_CORPUS_SQL, 2),
                                          (J.language_term_profiles, J.LANGUAGE_TERM_PROFILES_SQL, 2)],
                         ids=["search_top_documents", "search_file_corpus", "language_term_profiles"])
def test_ranking_matches_sql(spark, job, sql, item, folder):
    data_dir = os.path.join(data_root(), folder)
    con = duck(data_dir, TABLES)
    value = 3
    assert_same_ranking(rows_of_spark(job(spark, data_dir)), rows_of_duck(con, sql),
                        group=0, rank=1, item=item, value=value)
