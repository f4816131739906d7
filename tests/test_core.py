"""Core computations on small inputs built here: worked example, tokenizer, plans, properties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from termweave import doc_word_count, term_frequency, tfidf, tokenize
from termweave.functions.text import line_terms, text_terms
from termweave.operators.weights import check_n_docs, corpus_size, document_frequency

WORKED = [("file1.txt", "Kalo is yellow Kalo"), ("file2.txt", "yellow Kalo is an elephant")]


@pytest.fixture
def worked(spark):
    return spark.createDataFrame(WORKED, "doc_id string, text string")


def _rows(df, *cols):
    return {tuple(r[c] for c in cols[:-1]): r[cols[-1]] for r in df.collect()}


def test_worked_example_counts_weights_scores(worked):
    tf = _rows(doc_word_count(worked), "term", "doc_id", "tf")
    assert tf[("Kalo", "file1.txt")] == 2 and tf[("Kalo", "file2.txt")] == 1 and len(tf) == 8
    wf = _rows(term_frequency(worked), "term", "doc_id", "wf")
    assert wf[("Kalo", "file1.txt")] == 1.3010299956639813
    assert wf[("elephant", "file2.txt")] == 1.0
    scores = _rows(tfidf(worked), "term", "doc_id", "tfidf")
    assert scores[("an", "file2.txt")] == pytest.approx(0.3010299956639812, abs=1e-15)
    assert scores[("elephant", "file2.txt")] == pytest.approx(0.3010299956639812, abs=1e-15)
    zero = [k for k, v in scores.items() if v == 0.0]
    assert len(zero) == 6 and len(scores) == 8


@pytest.mark.parametrize("n,kalo,is_,elephant", [
    (4, 0.39164905395343774, 0.3010299956639812, 0.6020599913279624),
    (1, -0.39164905395343774, -0.3010299956639812, 0.0),
])
def test_worked_example_given_n(worked, n, kalo, is_, elephant):
    scores = _rows(tfidf(worked, n_docs=n), "term", "doc_id", "tfidf")
    assert scores[("Kalo", "file1.txt")] == pytest.approx(kalo, abs=1e-15)
    assert scores[("is", "file1.txt")] == pytest.approx(is_, abs=1e-15)
    assert scores[("elephant", "file2.txt")] == pytest.approx(elephant, abs=1e-15)


@pytest.mark.parametrize("bad", [0, -3, 2.5, "4", True, None])
def test_bad_document_count_is_rejected(worked, bad):
    if bad is None:
        assert tfidf(worked, n_docs=None).count() == 8
        return
    with pytest.raises(ValueError):
        check_n_docs(bad)
    with pytest.raises(ValueError):
        tfidf(worked, n_docs=bad)


TOKEN_CASES = [
    ("Spark spark SPARK", ["Spark", "spark", "SPARK"]),
    ("a, b.", ["a", ",", "b", "."]),
    ("don't re-run", ["don", "'", "t", "re", "-", "run"]),
    ("3.14 x_y", ["3", ".", "14", "x_y"]),
    ("a@b.org", ["a", "@", "b", ".", "org"]),
    ("a. - b", ["a", ". -", "b"]),
    ("a. ", ["a", ". "]),
    ("  (a", ["  (", "a"]),
    ("  a  ", ["a"]),
    ("   ", ["   "]),
    ("", []),
    ("...", ["..."]),
    ("café Straße año", ["café", "Straße", "año"]),
    ("中文 字", ["中文", "字"]),
    ("a ##### b", ["a", "#####", "b"]),
    ("a.\t.b", ["a", ".\t.", "b"]),
    ("éte", ["éte"]),
    ("x" + " " * 20000 + "!", ["x", "!"]),
    ("." + " " * 20000 + ".", ["." + " " * 20000 + "."]),
]


@pytest.mark.parametrize("line,expected", TOKEN_CASES, ids=[repr(c[0])[:20] for c in TOKEN_CASES])
def test_tokenizer_cases(spark, line, expected):
    df = spark.createDataFrame([(line,)], "l string")
    assert df.select(line_terms("l")).first()[0] == expected


def test_text_splits_lines(spark):
    df = spark.createDataFrame([("one\r\ntwo\rthree\nfour",), ("a.\n.b",), (None,)], "t string")
    got = [r[0] for r in df.select(text_terms("t")).collect()]
    assert got == [["one", "two", "three", "four"], ["a", ".", ".", "b"], None]


def test_tokenize_keeps_repeats_drops_null_ids_and_texts(spark):
    # Made-up rows: a repeated line, an empty and a null text, a null id.
    corpus = spark.createDataFrame([(1, "a a"), (1, "a"), (2, ""), (3, None), (None, "b")],
                                   "doc_id bigint, text string")
    assert sorted(tuple(r) for r in tokenize(corpus).collect()) == [(1, "a"), (1, "a"), (1, "a")]
    assert corpus_size(corpus).first()[0] == 3
    assert _rows(tfidf(corpus), "term", "doc_id", "tfidf")[("a", 1)] == pytest.approx(
        (1 + math.log10(3)) * math.log10(3))


def test_properties_on_small_corpus(spark):
    # Made-up documents with repeated words, punctuation and case variants.
    rows = [(i, " ".join(["w%d" % (j % (i + 2)) for j in range(i * 3 + 1)]) + (" . The the" if i % 2 else ""))
            for i in range(12)]
    corpus = spark.createDataFrame(rows, "doc_id bigint, text string")
    counts = doc_word_count(corpus)
    assert counts.agg(F.sum("tf")).first()[0] == tokenize(corpus).count()
    freq = document_frequency(counts)
    assert freq.agg(F.sum("df")).first()[0] == counts.count()
    n = corpus_size(corpus).first()[0]
    assert freq.where((F.col("df") < 1) | (F.col("df") > n)).count() == 0
    scores = tfidf(corpus).join(freq, "term")
    assert scores.where((F.col("tfidf") == 0) != (F.col("df") == n)).count() == 0
    assert scores.where(F.col("tfidf") < 0).count() == 0
    assert sorted(tfidf(corpus.repartition(5)).collect()) == sorted(tfidf(corpus.coalesce(1)).collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_stays_in_the_jvm_and_tokenizes_once(spark):
    corpus = spark.createDataFrame([(i, f"w{i} x y.") for i in range(50)], "doc_id bigint, text string")
    df = tfidf(corpus)
    df.collect()
    plan = _plan(df)
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("regexp_extract_all") == 1 or "ReusedExchange" in plan
