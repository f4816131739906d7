"""Many queries ranked at once against one query at a time."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from termweave.llm import batchsearch as B

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Made-up texts for the tests.
ODD = [None, "", "!?", "Été été ÉTÉ", "one-two_three", "a\x7fb\x85c", "word " * 3000]


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs, queries, k=10):
    counts = {i: Counter(_terms(t)) for i, t in docs}
    n_docs, total = sum(1 for c in counts.values() if c), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in queries:
        scores = []
        for i, c in counts.items():
            m = 100 - 90 + 90 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(_terms(text)) if c[t])
            scores += [(-score, i)] if score > 0 else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("at_once", [500, 7])
def test_ranks_like_single_queries(spark, at_once, monkeypatch):
    monkeypatch.setattr(B, "DOCS_AT_ONCE", 16)
    rng = random.Random(2)
    words = [f"Word{i}" for i in range(60)] + ["été", "one"]
    texts = ODD + [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(120)]
    docs = list(enumerate(texts + [texts[20]] * 30))
    queries = [(i, " ".join(rng.choices(words, k=12))) for i in range(20)] + [(20, None), (21, "nowhere"), (22, "One ONE one")]
    found = B.rank_for_queries(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, at int").repartition(3),
                               spark.createDataFrame(queries, "item_id long, text string"), at_once=at_once)
    assert sorted(map(tuple, found.collect())) == _ranked(docs, queries)


def test_shared_sets_add_up_to_the_queries():
    rng = random.Random(4)
    queries = [set(rng.choices(range(40), k=15)) for _ in range(30)] + [set(), {3}, {1, 2, 3}, {1, 2, 3}]
    shared, parts = B.share_terms(queries, 40)

    def spelled(part):
        return [part] if part < 40 else [t for p in shared[part - 40] for t in spelled(p)]

    assert [sorted(t for p in query for t in spelled(p)) for query in parts] == [sorted(q) for q in queries]
    assert len(shared) + sum(len(p) for p in parts) < sum(map(len, queries)) * 0.8


def test_no_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a"), (2, "b")], "item_id long, text string")
    assert B.rank_for_queries(docs.where("false"), queries).collect() == []
    assert B.rank_for_queries(docs, queries.where("false")).collect() == []
    assert [tuple(r)[:3] for r in B.rank_for_queries(docs, queries).collect()] == [(1, 1, 1)]
