"""Run-log and run-output operators on small made-up rows, against brute force."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from termweave.functions.paths import split_path_list_local
from termweave.jobs import runs as J
from termweave.operators import runs as R
from tests.conftest import data_root, rows_of_spark


@pytest.mark.parametrize("arg,status,value", [
    ("4", "valid", 4), (" 12 ", "valid", 12), ("+7", "valid", 7), ("0007", "valid", 7),
    ("0", "not_positive", None), ("-3", "not_positive", None), ("-0", "not_positive", None),
    ("four", "not_integer", None), ("7.5", "not_integer", None), ("1e3", "not_integer", None),
    ("", "missing", None), ("   ", "missing", None), (None, "missing", None),
    ("9223372036854775807", "valid", 9223372036854775807),
    ("9223372036854775808", "too_large", None), ("123456789012345678901", "too_large", None),
    ("-99999999999999999999", "not_positive", None),
])
def test_document_count_argument(spark, arg, status, value):
    df = spark.createDataFrame([(arg,)], "n_arg string")
    n, s = R.document_count_argument("n_arg")
    assert tuple(df.select(n, s).first()) == (value, status)


def test_expand_paths_matches_plain_split(spark):
    data_dir = os.path.join(data_root(), "odd")
    got = rows_of_spark(J.expand_input_paths(spark, data_dir))
    runs = spark.read.parquet(os.path.join(data_dir, "index_runs.parquet")).select("run_id", "input_paths").collect()
    want = [(r.run_id, i, p) for r in runs for i, p in enumerate(split_path_list_local(r.input_paths))]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("arg,pieces", [
    ("/a,/b", ["/a", "/b"]),
    ("/corpus/{shared,batch_002}", ["/corpus/{shared,batch_002}"]),
    (" /a , ,/a ", ["/a", "/a"]),
    ("/x/{a,b}/*.txt,/y", ["/x/{a,b}/*.txt", "/y"]),
    (",,", []),
    ("/x/{a,{b,c}},/y", ["/x/{a,{b,c}}", "/y"]),
    ("/x/{a,{b,c},d}/z}, /{y", ["/x/{a,{b,c},d}/z}", "/{y"]),
    ("", []),
])
def test_split_path_list(spark, arg, pieces):
    from termweave.functions.paths import split_path_list
    df = spark.createDataFrame([(arg,)], "a string")
    assert df.select(split_path_list("a")).first()[0] == pieces == split_path_list_local(arg)


def test_diff_runs_statuses(spark):
    nan = float("nan")
    # Made-up values covering each status and the NaN and tolerance rules.
    a = [("same", "d", 1.0), ("near", "d", 1.0), ("moved", "d", 1.0), ("gone", "d", 2.0),
         ("amb", "d", 1.0), ("amb", "d", 2.0), ("nan", "d", nan), ("inf", "d", float("inf"))]
    b = [("same", "d", 1.0), ("near", "d", 1.0 + 1e-12), ("moved", "d", 1.1), ("new", "d", 3.0),
         ("amb", "d", 1.0), ("nan", "d", nan), ("inf", "d", 5.0)]
    schema = "term string, doc_id string, value double"
    got = {r.term: (r.status, r.value_a, r.value_b)
           for r in R.diff_runs(spark.createDataFrame(a, schema), spark.createDataFrame(b, schema)).collect()}
    assert got == {"moved": ("changed", 1.0, 1.1), "gone": ("removed", 2.0, None), "new": ("added", None, 3.0),
                   "amb": ("ambiguous", None, 1.0), "inf": ("changed", float("inf"), 5.0)}


def test_latest_value_per_pair_prefers_latest_run_and_largest_value(spark):
    t0 = dt.datetime(2026, 1, 1)
    runs = spark.createDataFrame([(1, t0), (2, t0 + dt.timedelta(days=1))], "run_id bigint, started_at timestamp")
    vals = spark.createDataFrame([(1, "a", "d", 9.0), (2, "a", "d", 1.0), (2, "a", "d", float("nan")),
                                  (1, "b", "d", 4.0)], "run_id bigint, term string, doc_id string, value double")
    got = {r.term: (r.value, r.run_id) for r in R.latest_value_per_pair(vals, runs).collect()}
    assert math.isnan(got["a"][0]) and got["a"][1] == 2 and got["b"] == (4.0, 1)


def test_current_rows_replace_a_document_whole(spark):
    t0 = dt.datetime(2026, 1, 1)
    runs = spark.createDataFrame([(1, t0), (2, t0 + dt.timedelta(days=1))], "run_id bigint, started_at timestamp")
    w = spark.createDataFrame([(1, "old", "d", 1.0), (2, "new", "d", 1.0), (2, "new", "d", 1.5),
                               (1, "keep", "e", 2.0)], "run_id bigint, term string, doc_id string, wf double")
    got = sorted(tuple(r) for r in R.current_rows_per_document(w, runs).collect())
    assert got == [("keep", "e", 2.0, 1), ("new", "d", 1.5, 2)]


def test_refresh_reuses_unchanged_scores_and_matches_full_rescoring(spark):
    from termweave.jobs.runs import score_saved_weights
    schema = "term string, doc_id string, wf double"
    # Made-up matrices: document e changes one weight, N stays 3.
    old = spark.createDataFrame([("a", "d", 1.0), ("b", "d", 1.3), ("a", "e", 1.0), ("c", "f", 2.0),
                                 ("z", "f", 0.0)], schema)
    new = spark.createDataFrame([("a", "d", 1.0), ("b", "d", 1.3), ("a", "e", 1.5), ("b", "e", 1.0),
                                 ("c", "f", 2.0), ("z", "f", 0.0)], schema)
    n = lit(3)
    old_scores = score_saved_weights(old, n)
    # Mark kept rows so reuse is visible: add 100 to every old score.
    marked = old_scores.withColumn("tfidf", old_scores.tfidf + 100)
    got = {(r.term, r.doc_id): r.tfidf for r in R.refresh_scores(old, marked, new).collect()}
    want = {(r.term, r.doc_id): r.tfidf for r in score_saved_weights(new, n).collect()}
    assert set(got) == set(want)
    # Unchanged document and unchanged df: the stored score is reused.
    for key in [("a", "d"), ("c", "f"), ("z", "f")]:
        assert got[key] == pytest.approx(want[key] + 100)
    # Changed document (e) or changed df (b): scored again.
    for key in [("b", "d"), ("a", "e"), ("b", "e")]:
        assert got[key] == pytest.approx(want[key])


def test_refresh_rescores_everything_when_n_changes(spark):
    from termweave.jobs.runs import score_saved_weights
    schema = "term string, doc_id string, wf double"
    old = spark.createDataFrame([("a", "d", 1.0), ("c", "f", 2.0)], schema)
    new = spark.createDataFrame([("a", "d", 1.0), ("c", "f", 2.0), ("c", "g", 1.0)], schema)
    marked = score_saved_weights(old, lit(2)).selectExpr("term", "doc_id", "tfidf + 100 AS tfidf")
    got = sorted(tuple(r) for r in R.refresh_scores(old, marked, new).collect())
    want = sorted(tuple(r) for r in score_saved_weights(new, lit(3)).collect())
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert all(abs(g[2] - w[2]) < 1e-12 for g, w in zip(got, want))


def test_a_run_changes_frequencies_by_its_own_rows(spark, scratch):
    from termweave.operators.matrix import MatrixState
    schema = "term string, doc_id string, wf double"
    first = [("a", "d", 1.0), ("b", "d", 1.3), ("a", "e", 1.0), ("z", "e", 0.0), ("c", "f", 2.0)]
    second = [("a", "d", 1.5), ("n", "d", 1.0), ("a", "g", 1.0)]
    state = MatrixState(spark, scratch).add_run(spark.createDataFrame(first, schema)).add_run(spark.createDataFrame(second, schema))
    assert dict(map(tuple, state.frequencies().collect())) == {"a": 3, "c": 1, "n": 1}
    assert {tuple(r) for r in state.weights().collect()} == {*second, *first[2:]}
    got = {tuple(r)[:2]: r.tfidf for r in state.scores().collect()}
    assert got[("a", "d")] == pytest.approx(1.5 * math.log10(4 / 3)) and got[("z", "e")] == 0 and len(got) == 6
    # A later run reads none of the rows that it leaves alone, but for its own documents.
    third = state.add_run(spark.createDataFrame([("c", "f", 1.0)], schema))
    assert dict(map(tuple, third.frequencies().collect())) == {"a": 3, "c": 1, "n": 1} and third.weights().count() == 6


def lit(v):
    from pyspark.sql import functions as F
    return F.lit(v)
