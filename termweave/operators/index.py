"""Postings, inverted index and ranked posting lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.operators.vocabulary import top_per_group


def postings(weights: DataFrame, id_col: str = "doc_id", value_col: str = "wf") -> DataFrame:
    """``(term, posting)``: each weight re-keyed by its term.

    This flat form is the scalable one; it never puts a term's documents
    into a single row.
    """
    return weights.select("term", F.struct(F.col(id_col), F.col(value_col)).alias("posting"))


def inverted_index(weights: DataFrame, id_col: str = "doc_id", value_col: str = "wf") -> DataFrame:
    """``(term, postings)``: each term's ``(doc_id, wf)`` list sorted by document.

    One row per term holds the whole list, so the largest row grows with
    the largest document frequency; ``ranked_postings`` or ``postings``
    serve corpora where that is too large for one row.
    """
    return (postings(weights, id_col, value_col)
            .groupBy("term")
            .agg(F.sort_array(F.collect_list("posting")).alias("postings")))


def ranked_postings(scores: DataFrame, k: int = 10, id_col: str = "doc_id") -> DataFrame:
    """``(term, rank, id, tfidf)``: each term's ``k`` best documents.

    Ranked by score descending, ties by document ascending.  A hot term is
    cut to ``k`` rows per map task before its shuffle.
    """
    return top_per_group(scores, "term", [F.desc("tfidf"), F.asc(id_col)], k,
                         ["term", "rank", id_col, "tfidf"])
