"""Phrases, snippets and spelling: the tables against SQL, and small cases by hand."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from termweave.jobs import search as J
from termweave.jobs.files import DOC_WORD_COUNT_FILES_SQL
from termweave.operators.spelling import suggest_words
from tests.conftest import assert_same_rows, data_root, duck, rows_of_duck, rows_of_spark

TABLES = ["search_queries", "corpus_files", "corpus_lines"]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_phrases_match_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    rows = rows_of_spark(J.search_phrases(spark, data_dir))
    assert rows or folder == "sf0.001"
    assert_same_rows(rows, rows_of_duck(duck(data_dir, TABLES), J.SEARCH_PHRASES_SQL))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_snippets_match_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    con = duck(data_dir, TABLES)
    # Equal scores may rank hits differently in either engine, so both start from the same hits.
    con.register("hits", J.search_file_corpus(spark, data_dir).toPandas())
    rows = rows_of_spark(J.search_result_snippets(spark, data_dir))
    want = rows_of_duck(con, J.SEARCH_RESULT_SNIPPETS_SQL)
    assert_same_rows(rows, want)


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _nearest(words, corpus):
    """The suggestion for each word by trying all of the corpus."""
    want = set()
    for word in words - set(corpus):
        near = [(_distance(word.lower(), w.lower()), -n, w.encode(), w) for w, n in corpus.items() if abs(len(w) - len(word)) < 4]
        best = min((x for x in near if x[0] <= 2 and x[0] < len(word.lower())), default=None)
        want |= {(word, best[3], best[0])} if best else set()
    return want


def test_suggestions_for_typed_words(spark):
    con = duck(os.path.join(data_root(), "sf0.001"), TABLES)
    is_word = "regexp_matches(term, '^[\\p{L}\\p{Nd}_]')"
    corpus = dict(con.execute(f"SELECT term, sum(tf) FROM ({DOC_WORD_COUNT_FILES_SQL}) WHERE {is_word} GROUP BY term").fetchall())
    asked = dict(con.execute(f"SELECT term, count(*) FROM ({J.QUERY_TERMS_SQL}) WHERE {is_word} GROUP BY term").fetchall())
    found = {tuple(r) for r in J.search_spelling_suggestions(spark, os.path.join(data_root(), "sf0.001")).collect()}
    assert found and found == {(*row, asked[row[0]]) for row in _nearest(set(asked), corpus)}


def test_suggestions_are_the_nearest_words(spark):
    rng = random.Random(6)
    corpus = {"".join(rng.choices("abAé", k=rng.randint(1, 24))): rng.randint(1, 3) for _ in range(400)}
    words = set()
    for word in [*corpus][:200]:
        letters = list(word)
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(letters) + 1)
            letters[at:at + rng.randint(0, 1)] = rng.choices("abz", k=rng.randint(0, 1))
        words |= {"".join(letters)} - {""}
    want = _nearest(words, corpus)
    found = suggest_words(spark.createDataFrame([(w,) for w in words], "word string"), spark.createDataFrame([*corpus.items()], "term string, cf long"))
    assert len(want) > 100 and {tuple(r) for r in found.collect()} == want
    assert found.where(F.length("word") > 18).count() > 5
