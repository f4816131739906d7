"""Counts, log weights, document frequency, corpus size, IDF and TF-IDF.

Definitions (base-10 logarithms, real division, no smoothing):

* ``tf(t, d)``  occurrences of term ``t`` in document ``d``
* ``wf(t, d)``  ``1 + log10(tf)`` when ``tf > 0``, else ``0``
* ``df(t)``     documents containing ``t``
* ``idf(t)``    ``log10(N / df)``
* ``tfidf``     ``wf * idf``; pairs scoring ``0.0`` are kept

Every function takes and returns DataFrames and builds one lazy plan.  The
optional ``by`` columns compute all of it separately within groups (one
language, one source collection); a null group value is a group of its own.
"""

from __future__ import annotations

import numbers
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_n_docs(n_docs) -> int:
    """Validate a caller-supplied document count: a positive integer."""
    if isinstance(n_docs, bool) or not isinstance(n_docs, numbers.Integral):
        raise ValueError(f"the document count must be a positive integer, got {n_docs!r}")
    if n_docs <= 0:
        raise ValueError(f"the document count must be positive, got {n_docs}")
    return int(n_docs)


def log_weight(tf) -> Column:
    """``1 + log10(tf)`` for a positive count, else ``0.0``."""
    tf = F.col(tf) if isinstance(tf, str) else tf
    return F.when(tf > 0, F.lit(1.0) + F.log10(tf)).otherwise(F.lit(0.0))


def term_counts(tokens: DataFrame, id_col: str = "doc_id", by: Sequence[str] = ()) -> DataFrame:
    """``(*by, term, id_col, tf)``: occurrences per term and document.

    Partial aggregation runs before the shuffle, so a hot term or a huge
    document is combined map-side and never sent row by row.
    """
    return (tokens.groupBy(*by, "term", id_col)
            .agg(F.count(F.lit(1)).alias("tf")))


def log_weights(counts: DataFrame, id_col: str = "doc_id", by: Sequence[str] = ()) -> DataFrame:
    """``(*by, term, id_col, wf)`` from a count matrix."""
    return counts.select(*by, "term", id_col, log_weight("tf").alias("wf"))


def document_frequency(matrix: DataFrame, value_col: str = "tf", by: Sequence[str] = ()) -> DataFrame:
    """``(*by, term, df)``: documents holding each term.

    The matrix is unique on ``(term, document)``, so counting rows with a
    positive value counts distinct documents.  Reading ``value_col`` keeps
    this branch on the same columns as the scoring branch, so the count
    matrix is computed once and its shuffle is reused.
    """
    return (matrix.groupBy(*by, "term")
            .agg(F.count_if(F.col(value_col) > 0).alias("df")))


def corpus_size(corpus: DataFrame, id_col: str = "doc_id", by: Sequence[str] = ()) -> DataFrame:
    """``(*by, n_docs)``: distinct non-null document ids.

    Documents whose text is null, empty or holds no token still count.
    """
    return (corpus.where(F.col(id_col).isNotNull())
            .groupBy(*by).agg(F.count_distinct(id_col).alias("n_docs")))


def n_docs_column(corpus: DataFrame | None, n_docs=None, id_col: str = "doc_id") -> Column:
    """``N`` as a column: the caller's value, or a scalar subquery over ``corpus``."""
    if n_docs is not None:
        return F.lit(check_n_docs(n_docs)).cast("bigint")
    if corpus is None:
        raise ValueError("either a corpus or a document count is needed")
    return corpus_size(corpus, id_col).scalar()


def idf_column(n_docs: Column, df: Column) -> Column:
    """``log10(N / df)`` with real division; null for a term in no document."""
    return F.when(df > 0, F.log10(n_docs.cast("double") / df.cast("double")))


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; keeps one copy of each key."""
    if not keys:
        raise ValueError("join_on needs at least one key")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def idf(doc_freq: DataFrame, n_docs: Column | DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, term, df, idf)``.

    ``n_docs`` is a column (a literal or scalar subquery) or, with ``by``, a
    per-group ``(*by, n_docs)`` table.
    """
    if isinstance(n_docs, DataFrame):
        with_n = join_on(doc_freq, n_docs, list(by))
        return with_n.select(*by, "term", "df", idf_column(F.col("n_docs"), F.col("df")).alias("idf"))
    return doc_freq.select(*by, "term", "df", idf_column(n_docs, F.col("df")).alias("idf"))


def score(weights: DataFrame, term_idf: DataFrame, id_col: str = "doc_id",
          by: Sequence[str] = (), value_col: str = "wf") -> DataFrame:
    """``(*by, term, id_col, tfidf)``: each weight times its term's IDF.

    A many-to-one equi-join on the term.  Neither side is forced to
    broadcast, because the vocabulary grows with the corpus; adaptive
    execution picks a broadcast at run time when the IDF side turns out
    small, and splits a hot term's partition otherwise.
    """
    keys = [*by, "term"]
    joined = (weights.join(term_idf.select(*keys, "idf"), keys) if not by
              else join_on(weights, term_idf.select(*keys, "idf"), keys))
    value = F.when(F.col(value_col) == 0, F.lit(0.0)).otherwise(F.col(value_col) * F.col("idf"))
    return joined.select(*by, "term", id_col, value.alias("tfidf"))


def tfidf_from_counts(counts: DataFrame, n_docs: Column, id_col: str = "doc_id") -> DataFrame:
    """``(term, id_col, tfidf)`` from a count matrix and a document count column."""
    weights = log_weights(counts, id_col)
    freq = document_frequency(counts)
    return score(weights, idf(freq, n_docs), id_col)
