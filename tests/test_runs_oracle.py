"""Jobs over earlier runs' records against their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from termweave.jobs import runs as J
from tests.conftest import assert_same_rows, data_root, duck, rows_of_duck, rows_of_spark

CASES = [
    (J.read_score_files, J.READ_SCORE_FILES_SQL),
    (J.read_score_files_quarantine, J.READ_SCORE_FILES_QUARANTINE_SQL),
    (J.log_weights_from_count_files, J.LOG_WEIGHTS_FROM_COUNT_FILES_SQL),
    (J.merge_score_runs, J.MERGE_SCORE_RUNS_SQL),
    (J.validate_run_arguments, J.VALIDATE_RUN_ARGUMENTS_SQL),
    (J.tfidf_from_saved_weights, J.TFIDF_FROM_SAVED_WEIGHTS_SQL),
    (J.upsert_saved_weights, J.UPSERT_SAVED_WEIGHTS_SQL),
    (J.incremental_tfidf_refresh, J.INCREMENTAL_TFIDF_REFRESH_SQL),
    (J.tfidf_from_score_files, J.TFIDF_FROM_SCORE_FILES_SQL),
    (J.diff_score_runs, J.DIFF_SCORE_RUNS_SQL),
    (J.reindex_changed_files, J.REINDEX_CHANGED_FILES_SQL),
]

TABLES = ["score_lines", "index_runs", "saved_weights", "corpus_files", "corpus_lines"]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    con = duck(data_dir, TABLES)
    assert_same_rows(rows_of_spark(job(spark, data_dir)), rows_of_duck(con, sql))


def test_strict_reader_fails_on_junk_line(spark, scratch):
    data_dir = os.path.join(data_root(), "sf0.01")
    rows = J.read_score_files(spark, data_dir, f"{scratch}/failures").collect()
    lines = spark.read.parquet(f"{data_dir}/score_lines.parquet").collect()
    junk = {(r.run_id, r.out_file) for r in lines if "\t" not in r.line or "#####" not in r.line.rpartition("\t")[0][1:]}
    failures = spark.read.parquet(f"{scratch}/failures").collect()
    assert junk and {(r.run_id, r.out_file) for r in failures} == junk
    assert all((r.run_id, r.out_file, r.line_no, r.line) in {tuple(x) for x in lines} for r in failures)
    assert len(rows) == sum((r.run_id, r.out_file) not in junk for r in lines) > 0


def test_a_file_with_a_junk_line_is_left_out_whole(spark, scratch):
    # Made-up lines; "junk" and the line without a document id are malformed on purpose.
    lines = [(1, "a", 1, "x#####d\t1.5"), (1, "a", 2, "x#####d\t1.5"), (1, "b", 1, "y#####d\t2"), (1, "b", 2, "junk"),
             (2, "a", 1, "z#####\t1"), (2, "b", 1, "z#####e\tmany")]
    spark.createDataFrame(lines, "run_id long, out_file string, line_no long, line string").write.parquet(f"{scratch}/score_lines.parquet")
    rows = rows_of_spark(J.read_score_files(spark, scratch, f"{scratch}/failures"))
    assert sorted(rows) == [(1, "x", "d", 1.5), (1, "x", "d", 1.5), (2, "z", "e", 0.0)]
    assert sorted(rows_of_spark(spark.read.parquet(f"{scratch}/failures"))) == [(1, "b", 2, "junk"), (2, "a", 1, "z#####\t1")]
