"""Approximate statistics and similarity: bounds, exact references and brute force."""

from __future__ import annotations

import math
import os

import pytest

from termweave.jobs import analysis as J
from termweave.jobs import documents as D
from termweave.operators.collocations import neighbouring_words
from tests.conftest import assert_same_ranking, assert_same_rows, data_root, duck, rows_of_duck, rows_of_spark, sf_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_distinct_terms_within_five_percent(spark, folder):
    exact = duck(folder, ["documents"]).execute(
        f"WITH {D.DOC_CTE} SELECT count(DISTINCT term) FROM tokens").fetchall()[0][0]
    est = J.approx_distinct_terms(spark, folder).collect()[0][0]
    assert abs(est - exact) <= 0.05 * exact


def test_document_frequency_bounds(spark, folder):
    con = duck(folder, ["documents"])
    exact = dict(rows_of_duck(con, D.DOCUMENT_FREQUENCY_SQL))
    pairs = sum(exact.values())
    est = dict(rows_of_spark(J.approx_document_frequency(spark, folder)))
    assert set(est) == set(exact)
    slack = math.ceil(0.001 * pairs)
    assert all(est[t] >= exact[t] for t in exact)
    within = sum(1 for t in exact if est[t] <= exact[t] + slack)
    assert within >= 0.99 * len(exact)


def test_heavy_terms_bounds(spark, folder):
    con = duck(folder, ["documents"])
    cf = {t: c for t, c, _ in rows_of_duck(con, D.COLLECTION_VOCABULARY_SQL)}
    total = sum(cf.values())
    got = dict(rows_of_spark(J.approx_heavy_terms(spark, folder)))
    assert all(t in got for t, c in cf.items() if c >= 0.001 * total)
    assert all(cf[t] >= 0.0009 * total for t in got)
    assert all(abs(got[t] - cf[t]) <= 0.0001 * total for t in got)


def test_length_quantiles_rank_error(spark, folder):
    con = duck(folder, ["documents"])
    lengths = sorted(r[0] for r in con.execute(J.APPROX_DOCUMENT_LENGTH_QUANTILES_EXACT_SQL).fetchall())
    n = len(lengths)
    for q, v in rows_of_spark(J.approx_document_length_quantiles(spark, folder)):
        lo = sum(1 for x in lengths if x < v)
        hi = sum(1 for x in lengths if x <= v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_similar_pairs_match_brute_force(spark, folder):
    con = duck(folder, ["documents"])
    got = rows_of_spark(J.similar_document_pairs(spark, folder))
    want = rows_of_duck(con, J.SIMILAR_DOCUMENT_PAIRS_SQL)
    # Pairs within 1e-9 of the threshold may fall either way.
    got = [r for r in got if abs(r[2] - 0.5) > 1e-9]
    want = [r for r in want if abs(r[2] - 0.5) > 1e-9]
    assert_same_rows(got, want)


def test_top_k_matches_brute_force(spark, folder):
    con = duck(folder, ["documents"])
    assert_same_ranking(rows_of_spark(J.similar_documents_top_k(spark, folder)),
                        rows_of_duck(con, J.SIMILAR_DOCUMENTS_TOP_K_SQL), group=0, rank=1, item=2, value=3, cut=5)


@pytest.mark.parametrize("block_docs", [1000, 70])
def test_block_size_never_changes_the_neighbours(spark, block_docs):
    folder = sf_dir()
    assert_same_ranking(rows_of_spark(J.similar_documents_top_k_blocks(spark, folder, block_docs)),
                        rows_of_duck(duck(folder, ["documents"]), J.SIMILAR_DOCUMENTS_TOP_K_SQL), group=0, rank=1, item=2, value=3, cut=5)
    with pytest.raises(ValueError):
        J.similar_documents_top_k_blocks(spark, folder, 0)


def test_groups_are_components_of_strong_pairs(spark, folder):
    con = duck(folder, ["documents"])
    edges = [r for r in rows_of_duck(con, J.SIMILAR_DOCUMENT_PAIRS_SQL) if r[2] >= 0.8]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b, _ in edges:
        parent[find(a)] = find(b)
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    want = [(d, min(m), len(m)) for m in members.values() for d in m]
    assert_same_rows(rows_of_spark(J.similar_document_groups(spark, folder)), want)


def test_hashed_neighbours_are_true_similar_pairs(spark, folder):
    con = duck(folder, ["documents"])
    exact = {(a, b): c for a, b, c in rows_of_duck(con, J.SIMILAR_DOCUMENT_PAIRS_SQL)}
    got = rows_of_spark(J.approx_similar_documents(spark, folder))
    assert got
    for a, b, c in got:
        assert a < b and (a, b) in exact and abs(exact[(a, b)] - c) < 1e-9
    assert len(got) == len({(a, b) for a, b, _ in got})
    assert len(got) >= 0.5 * sum(1 for c in exact.values() if c >= 0.9)


def test_hashed_neighbours_find_nine_in_ten_pairs(spark):
    folder = os.path.join(data_root(), "sf0.01")
    exact = rows_of_duck(duck(folder, ["documents"]), J.SIMILAR_DOCUMENT_PAIRS_SQL)
    assert len(set(rows_of_spark(J.approx_similar_documents(spark, folder)))) >= 0.9 * len(exact) > 100


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rolling_estimates_are_close(spark, folder):
    from termweave.jobs.files import FILE_LINES_SQL, READABLE_SQL
    from termweave.functions.text import TOKEN_PATTERN
    data_dir = os.path.join(data_root(), folder)
    con = duck(data_dir, ["corpus_files", "corpus_lines"])
    lines = FILE_LINES_SQL.replace("l.byte_offset,", "CAST(timezone('UTC', l.event_at) AS DATE) AS day,", 1)
    con.execute(f"CREATE TABLE t AS WITH {READABLE_SQL}, {lines}, p AS (SELECT doc_id, day, unnest(regexp_split_to_array(text, "
                f"'\\r\\n|\\r|\\n')) AS line FROM flines) SELECT DISTINCT doc_id, day, unnest(regexp_extract_all(line, '{TOKEN_PATTERN}')) AS term FROM p")
    exact = {r[0]: r[1:] for r in con.execute(
        "SELECT d.day, count(DISTINCT term) FILTER (WHERE t.day = d.day), count(DISTINCT term), count(DISTINCT doc_id) "
        "FROM (SELECT DISTINCT day FROM t) d JOIN t ON t.day BETWEEN d.day - 6 AND d.day GROUP BY d.day").fetchall()}
    got = {r[0]: tuple(r)[1:] for r in J.rolling_vocabulary_estimates(spark, data_dir).collect()}
    assert got.keys() == exact.keys() and len(got) > 20
    assert all(abs(a - b) <= max(2, 0.05 * b) for day in got for a, b in zip(got[day], exact[day]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collocations_match_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    rows = rows_of_spark(J.corpus_collocations(spark, data_dir))
    assert rows
    assert_same_rows(rows, rows_of_duck(duck(data_dir, ["corpus_files", "corpus_lines"]), J.CORPUS_COLLOCATIONS_SQL))


def test_only_words_side_by_side_are_neighbours(spark):
    lines = [("d", "new york, new york"), ("d", "new\rold york new"), ("e", "new york"), (None, "new york"), ("e", None), ("e", "one")]
    found = neighbouring_words(spark.createDataFrame(lines, "doc_id string, text string"))
    assert {tuple(r) for r in found.collect()} == {("new", "york", 3, 2), ("old", "york", 1, 1), ("york", "new", 1, 1)}
