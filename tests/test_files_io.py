"""Text files in and out, built in a scratch folder: naming, hidden and empty files, the line format."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from termweave.functions.scores import is_score_line, parsed_columns
from termweave.plans.files import doc_word_count_text, term_frequency_text, tfidf_text
from termweave.sources.scorefiles import parse_lines, read_score_files, write_scores
from termweave.sources.textfiles import listed_documents, read_text_files


def _write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


@pytest.fixture
def corpus_dir(scratch):
    # Made-up files for the test, including deliberately invalid UTF-8 bytes.
    root = os.path.join(scratch, "in")
    _write(root, "a/x.txt", b"one\r\ntwo\rthree\nfour")
    _write(root, "b/x.txt", b"one")
    _write(root, "a/sp ace%+é.txt", b"sp")
    _write(root, "a/k=v.txt", b"kv")
    _write(root, "a/empty.txt", b"")
    _write(root, "a/blank.txt", b"\n")
    _write(root, "a/_h.txt", b"h")
    _write(root, "a/.h", b"h")
    _write(root, "a/bom.txt", b"\xef\xbb\xbfbom")
    _write(root, "a/bad.txt", b"a\xffb")
    _write(root, "a/z.txt.gz", gzip.compress(b"zip"))
    _write(root, "n/top.txt", b"top")
    _write(root, "n/sub/in.txt", b"in")
    return root


def test_read_text_files_names_and_lines(spark, corpus_dir):
    rows = read_text_files(spark, [os.path.join(corpus_dir, "a"), os.path.join(corpus_dir, "b")]).collect()
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r.text)
    assert sorted(by_doc["x.txt"]) == sorted(["one", "two", "three", "four", "one"])
    assert by_doc["sp ace%+é.txt"] == ["sp"]
    assert by_doc["k=v.txt"] == ["kv"]
    assert by_doc["blank.txt"] == [""]
    assert by_doc["bom.txt"] == ["bom"]
    assert by_doc["z.txt.gz"] == ["zip"]
    assert "empty.txt" not in by_doc and "_h.txt" not in by_doc and ".h" not in by_doc


def test_bad_bytes_become_replacement_character(spark, corpus_dir):
    corpus = read_text_files(spark, os.path.join(corpus_dir, "a", "bad.txt"))
    counts = doc_word_count_text(spark, os.path.join(corpus_dir, "a", "bad.txt"),
                                 os.path.join(corpus_dir, "..", "out-bad"))
    assert corpus.first().text == "a�b"
    assert sorted(r.term for r in counts.collect()) == ["a", "b", "�"]


def test_listing_counts_empty_files_and_repeats(spark, corpus_dir):
    a = os.path.join(corpus_dir, "a")
    docs = [r.doc_id for r in listed_documents(spark, a).collect()]
    assert "empty.txt" in docs and "_h.txt" not in docs
    twice = read_text_files(spark, f"{a}/k=v.txt,{a}/k=v.txt").collect()
    assert [r.text for r in twice] == ["kv", "kv"]


def test_nested_files_need_recursive_lookup(spark, corpus_dir):
    n = os.path.join(corpus_dir, "n")
    flat = {r.doc_id for r in read_text_files(spark, n).collect()}
    deep = {r.doc_id for r in read_text_files(spark, n, recursive=True).collect()}
    assert flat == {"top.txt"} and deep == {"top.txt", "in.txt"}


def test_tfidf_text_worked_example(spark, scratch):
    root = os.path.join(scratch, "worked")
    _write(root, "file1.txt", b"Kalo is yellow Kalo")
    _write(root, "file2.txt", b"yellow Kalo is an elephant")
    out = os.path.join(scratch, "out")
    tfidf_text(spark, root, out)
    lines = sorted(spark.read.text(out).collect())
    got = {r.value for r in lines}
    assert "an#####file2.txt\t0.3010299956639812" in got
    assert "Kalo#####file1.txt\t0.0" in got and len(got) == 8
    with pytest.raises(Exception):
        tfidf_text(spark, root, out)
    with pytest.raises(ValueError):
        tfidf_text(spark, root, os.path.join(scratch, "never"), n_docs=0)
    assert not os.path.exists(os.path.join(scratch, "never"))


def _lines(folder):
    """The lines of all part files, read in sequence."""
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return [line for p in parts for line in open(os.path.join(folder, p), encoding="utf-8").read().splitlines()]


def test_counts_and_weights_are_ordered_by_pair_and_scores_by_term(spark, scratch):
    source = _write(scratch, "f.txt", b"x . y .! z")
    runs = {"tf": doc_word_count_text, "wf": term_frequency_text, "tfidf": tfidf_text}
    for name, run in runs.items():
        run(spark, source, os.path.join(scratch, name), **({"n_docs": 10} if name == "tfidf" else {}))
        with pytest.raises(FileExistsError):
            run(spark, source, os.path.join(scratch, name))
    by_pair = [".!", ".", "x", "y", "z"]
    assert _lines(os.path.join(scratch, "tf")) == [f"{t}#####f.txt\t1" for t in by_pair]
    assert _lines(os.path.join(scratch, "wf")) == [f"{t}#####f.txt\t1.0" for t in by_pair]
    assert _lines(os.path.join(scratch, "tfidf")) == [f"{t}#####f.txt\t1.0" for t in sorted(by_pair)]


SCORE_CASES = [
    ("is#####f.txt\t1.0", ("is", "f.txt", 1.0)),
    ("######f.txt\t1.0", ("#", "f.txt", 1.0)),
    ("##########f.txt\t1.0", ("#####", "f.txt", 1.0)),
    (".\t.#####f.txt\t1.0", (".\t.", "f.txt", 1.0)),
    ("a#####k=v.txt\t1.0", ("a", "k=v.txt", 1.0)),
    ("a#####f.txt\tx", ("a", "f.txt", 0.0)),
    ("a#####f.txt\t", ("a", "f.txt", 0.0)),
    ("a#####f.txt\t 2.0", ("a", "f.txt", 2.0)),
    ("a#####f.txt\t1,5", ("a", "f.txt", 0.0)),
    ("a#####f.txt\t1d", ("a", "f.txt", 0.0)),
    ("a#####f.txt\t-Infinity", ("a", "f.txt", float("-inf"))),
    ("a#####f.txt\t4.3451177401772974E-4", ("a", "f.txt", 4.3451177401772974e-4)),
]


def test_score_line_parsing(spark):
    df = spark.createDataFrame([(line,) for line, _ in SCORE_CASES], "line string")
    got = [tuple(r) for r in df.select(*parsed_columns("line")).collect()]
    assert got == [want for _, want in SCORE_CASES]
    nan = spark.createDataFrame([("a#####f.txt\tNaN",)], "line string").select(*parsed_columns("line")).first()
    assert nan.value != nan.value


@pytest.mark.parametrize("line", ["junk", "a#####\t1", "#####f\t1", "a#####f.txt", "a\t1"])
def test_malformed_lines(spark, line):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(is_score_line("line")).first()[0] is False
    with pytest.raises(Exception, match="malformed score line"):
        parse_lines(df).collect()


def test_write_then_read_back_in_key_order(spark, scratch):
    # Made-up pairs: delimiter collisions and one id the format cannot carry.
    rows = [(".", "d", 1.0), (".!", "d", 2.0), (". -", "d", 3.0), ("B", "d", 4.0), ("a", "d", 5.0),
            ("é", "d", 6.0), ("x#", "d", 7.0), ("t\tab", "d", 8.0), ("y", "#bad", 9.0)]
    scores = spark.createDataFrame(rows, "term string, doc_id string, wf double")
    out = os.path.join(scratch, "scores")
    rejects = write_scores(scores, out, "wf")
    assert [tuple(r) for r in rejects.collect()] == [("y", "#bad", 9.0)]
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    lines = [ln for p in parts for ln in open(os.path.join(out, p), encoding="utf-8").read().splitlines()]
    assert [ln.split("#####")[0] for ln in lines[:6]] == [". -", ".!", ".", "B", "a", "t\tab"] or \
        lines == sorted(lines, key=lambda s: s.split("\t")[0].encode())
    back = sorted(tuple(r) for r in read_score_files(spark, out, "wf").collect())
    assert back == sorted(r for r in rows if r[1] != "#bad")
    with pytest.raises(Exception):
        write_scores(scores, out, "wf")


def test_count_lines_use_plain_integers(spark, scratch):
    counts = spark.createDataFrame([("a", "f", 3)], "term string, doc_id string, tf bigint")
    out = os.path.join(scratch, "counts")
    write_scores(counts, out, "tf")
    assert spark.read.text(out).first().value == "a#####f\t3"
    assert read_score_files(spark, out).where(F.col("value") == 3.0).count() == 1
