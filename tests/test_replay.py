"""Replayed runs and index freshness: the tables against SQL, and small cases by hand."""

from __future__ import annotations

import math
import os

import pytest

from termweave.jobs import runs as J
from termweave.operators import runs as R
from tests.conftest import assert_same_rows, data_root, duck, rows_of_duck, rows_of_spark

TABLES = ["corpus_files", "corpus_lines", "index_runs", "saved_weights"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_matches_sql(spark, folder, scratch):
    data_dir = os.path.join(data_root(), folder)
    con = duck(data_dir, TABLES)
    con.register("run_paths", J.expand_input_paths(spark, data_dir).toPandas())
    rows = rows_of_spark(J.replay_tfidf_runs(spark, data_dir, f"{scratch}/unusable"))
    assert rows
    assert_same_rows(rows, rows_of_duck(con, J.REPLAY_TFIDF_RUNS_SQL))
    unusable = {tuple(r) for r in spark.read.parquet(f"{scratch}/unusable").collect()}
    assert unusable == set(con.execute(f"SELECT run_id, status FROM ({J.VALIDATE_RUN_ARGUMENTS_SQL}) WHERE status <> 'valid'").fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_freshness_matches_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    rows = rows_of_spark(J.index_freshness(spark, data_dir))
    assert len({r[1] for r in rows}) > 1
    want = rows_of_duck(duck(data_dir, TABLES), J.INDEX_FRESHNESS_SQL)
    assert_same_rows([tuple(str(v)[:19] for v in r) for r in rows], [tuple(str(v)[:19] for v in r) for r in want])


FILES = ["/c/a/x.txt", "/c/a/sub/x.txt", "/c/b/x.txt", "/c/b/y[1].txt", "/c/b/{z", "/top"]


PATTERNS = {"/c/a": "0", "/c/*": "0234", "/c/*/*": "01234", "/c/{a,b}/x.txt": "02", "/c/{a,{b,d}}/?.txt": "02",
            "/c/b/y[1].txt": "3", "/c/b/{z": "4", "/c/b/}{": "", "/C/a": "", "/c/a/x.tx": "", "/c/a/x?txt": "0", "*": "", "/*": "5", "/top": "5",
            "/": "5", "x.txt": "", "/c/a/": ""}


def test_patterns_match_files_and_folders(spark):
    files = spark.createDataFrame(list(enumerate(FILES)), "file_id long, path string")
    paths = spark.createDataFrame([(path,) for path in PATTERNS] * 2, "path string")
    found = {path: "" for path in PATTERNS}
    for row in R.match_listing(paths, files).orderBy("file_id").collect():
        found[row.path] += str(row.file_id)
    assert found == PATTERNS


def test_a_file_read_twice_counts_twice(spark):
    counts = spark.createDataFrame([(1, "d", "a", 5), (2, "d", "a", 1), (3, "e", "a", 1)], "file_id long, doc_id string, term string, tf long")
    reads = spark.createDataFrame([(7, 1), (7, 1), (7, 3), (8, 2)], "run_id long, file_id long")
    runs = spark.createDataFrame([(7, 20), (8, 1), (9, 4)], "run_id long, n_docs long")
    got = {tuple(r)[:3]: r.tfidf for r in R.replay_scores(runs, reads, counts).collect()}
    assert got == {(7, "a", "d"): pytest.approx(2 * math.log10(10)), (7, "a", "e"): 1.0, (8, "a", "d"): 0.0}
