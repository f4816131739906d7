"""Text probabilities against plain counts of words and pairs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from termweave.llm import ngrams as N

# Made-up texts for the tests.
ODD = [None, "", " \n", "One one ONE", "Ünïcode Ünïcode ünïcode", "x" * 5000, "a\x1cb \x85 c\x0bd", "new words only"]


def _tokens(text):
    plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", plain) + [None]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    made = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(300)], k=rng.randint(1, 200))) for _ in range(200)]
    return ODD + made + [made[3], made[3]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, item string").repartition(3)


@pytest.mark.parametrize("blocks_at_once", [N.BLOCKS_AT_ONCE, 1])
def test_scores_follow_counts(docs, texts, blocks_at_once, monkeypatch):
    monkeypatch.setattr(N, "FREQUENT", 0.01)
    train = [t for i, t in enumerate(texts) if i % 5]
    counts = Counter(t for text in train for t in _tokens(text))
    pairs = Counter(p for text in train for p in zip([None, *_tokens(text)], _tokens(text)))
    total, width = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    monkeypatch.setattr(N, "BITS_PER_ENTRY", 200)
    model = N.train_text_model(docs.where("doc_id % 5 > 0"), blocks_at_once)
    assert (len(model.parts) > 2) == (blocks_at_once == 1)
    scored = {r.doc_id: r for r in N.score_texts(docs, model).collect()}
    assert len(scored) == len(texts)
    for i, text in enumerate(texts):
        tokens, row = _tokens(text), scored[i]
        assert (row.n_tokens, row.n_known, row.train_tokens, row.item) == (len(tokens), sum(t in counts for t in tokens), total, "clash")
        assert math.isclose(row.base_score, sum(math.log10((counts[t] + 0.5) / width) for t in tokens), rel_tol=1e-9)
        exact = sum(math.log10(((n if (n := pairs[p, t]) >= N.LEAST_PAIRS else 0) + N.PRIOR * (counts[t] + 0.5) / width)
                               / (counts[p] + N.PRIOR)) for p, t in zip([None, *tokens], tokens))
        assert abs(row.score - exact) < 0.1 * len(tokens)


def test_filter_gives_levels_back():
    counts = np.array([1, 2, 3, 4, 5, 6, 1000, 10**9])
    levels = N.levels_of(counts)
    assert levels.tolist()[:6] == [1, 2, 3, 4, 4, 5]
    assert np.all(np.abs(N.TYPICAL[levels] / counts - 1) < 0.26)


def test_nothing_to_learn_from(docs):
    scored = N.score_texts(docs, N.train_text_model(docs.where("false")))
    assert {(r.n_known, r.train_tokens, r.base_score) for r in scored.collect()} == {(0, 0, 0.0)}
    assert N.score_texts(docs.where("false"), N.train_text_model(docs)).collect() == []
