"""The three end-to-end computations over any corpus table.

A corpus is any DataFrame with a document id column and a text column; rows
sharing an id form one document.  These mirror the three classic jobs: raw
term counts, log-scaled term weights, and TF-IDF with the document count
either derived from the corpus or supplied by the caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from termweave.operators.tokenize import tokenize
from termweave.operators.weights import (
    corpus_size,
    document_frequency,
    idf,
    log_weights,
    n_docs_column,
    score,
    term_counts,
)
from termweave.session import spread


def doc_word_count(corpus: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   by: Sequence[str] = ()) -> DataFrame:
    """``(*by, term, id_col, tf)`` for every occurring pair.

    Only the id, text and grouping columns are kept before the input is
    spread, so the scan reads nothing else.
    """
    narrow = spread(corpus.select(id_col, text_col, *by))
    return term_counts(tokenize(narrow, id_col, text_col, keep=tuple(by)), id_col, by)


def term_frequency(corpus: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(term, id_col, wf)`` with ``wf = 1 + log10(tf)``."""
    return log_weights(doc_word_count(corpus, id_col, text_col), id_col)


def term_statistics(corpus: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    n_docs=None) -> DataFrame:
    """``(term, df, idf)`` with ``N`` derived from the corpus unless given."""
    counts = doc_word_count(corpus, id_col, text_col)
    return idf(document_frequency(counts), n_docs_column(corpus, n_docs, id_col))


def tfidf(corpus: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          n_docs=None, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, term, id_col, tfidf)`` for every occurring pair.

    ``N`` is the number of distinct ids in ``corpus`` (documents without
    tokens included) unless ``n_docs`` is given; a given value must be a
    positive integer and is checked before any plan is built.  With ``by``,
    ``N`` and ``df`` are taken within each group.  Scores are computed from
    the weights, and ``df`` counts positive weights, so the corpus is
    tokenized and counted once for both branches.
    """
    if by and n_docs is not None:
        raise ValueError("a fixed document count cannot be combined with grouping")
    counts = doc_word_count(corpus, id_col, text_col, by)
    weights = log_weights(counts, id_col, by)
    freq = document_frequency(weights, "wf", by)
    n = corpus_size(corpus, id_col, by) if by else n_docs_column(corpus, n_docs, id_col)
    return score(weights, idf(freq, n, by), id_col, by)
