"""File-corpus jobs against their DuckDB statements, on the small tables."""

from __future__ import annotations

import os

import pytest

from termweave.jobs import files as J
from tests.conftest import assert_same_ranking, assert_same_rows, data_root, duck, rows_of_duck, rows_of_spark

CASES = [
    (J.read_corpus_files, J.READ_CORPUS_FILES_SQL, False),
    (J.corpus_size_files, J.CORPUS_SIZE_FILES_SQL, False),
    (J.corpus_file_inventory, J.CORPUS_FILE_INVENTORY_SQL, False),
    (J.name_collision_report, J.NAME_COLLISION_REPORT_SQL, False),
    (J.tokenize_file_lines, J.TOKENIZE_FILE_LINES_SQL, False),
    (J.doc_word_count_files, J.DOC_WORD_COUNT_FILES_SQL, False),
    (J.term_frequency_files, J.TERM_FREQUENCY_FILES_SQL, False),
    (J.tfidf_files, J.TFIDF_FILES_SQL, False),
    (J.tfidf_files_given_n, J.TFIDF_FILES_GIVEN_N_SQL, False),
    (J.tfidf_files_by_path, J.TFIDF_FILES_BY_PATH_SQL, False),
    (J.write_count_files, J.WRITE_COUNT_FILES_SQL, False),
    (J.ordered_count_lines, J.ORDERED_COUNT_LINES_SQL, False),
    (J.ordered_score_lines, J.ORDERED_SCORE_LINES_SQL, False),
]

TABLES = ["corpus_files", "corpus_lines", "file_topics"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, ordered, folder):
    data_dir = os.path.join(data_root(), folder)
    con = duck(data_dir, TABLES)
    assert_same_rows(rows_of_spark(job(spark, data_dir)), rows_of_duck(con, sql), ordered)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_topic_keywords_matches_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    con = duck(data_dir, TABLES)
    assert_same_ranking(rows_of_spark(J.topic_keywords(spark, data_dir)),
                        rows_of_duck(con, J.TOPIC_KEYWORDS_SQL), group=0, rank=1, item=2, value=3)
