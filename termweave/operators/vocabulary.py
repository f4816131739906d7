"""Vocabulary and per-document statistics over count and score matrices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def collection_vocabulary(counts: DataFrame) -> DataFrame:
    """``(term, cf, df)``: total occurrences and documents per term."""
    return counts.groupBy("term").agg(F.sum("tf").cast("bigint").alias("cf"),
                                      F.count(F.lit(1)).alias("df"))


def document_lengths(counts: DataFrame, corpus: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(id, n_tokens, n_terms, max_tf)`` for every document id of ``corpus``.

    Documents without tokens get zeros.  The per-document aggregate is
    partial before its shuffle, and the outer join is on the document id.
    """
    per_doc = counts.groupBy(id_col).agg(F.sum("tf").cast("bigint").alias("n_tokens"),
                                         F.count(F.lit(1)).alias("n_terms"),
                                         F.max("tf").alias("max_tf"))
    ids = corpus.where(F.col(id_col).isNotNull()).select(id_col).distinct()
    return (ids.join(per_doc, id_col, "left")
            .select(id_col, *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
                              for c in ("n_tokens", "n_terms", "max_tf")]))


def control_totals(corpus: DataFrame, counts: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row of corpus totals.

    All totals of terms and pairs come from one aggregate per term, so the
    texts are split into terms once.
    """
    docs = (corpus.where(F.col(id_col).isNotNull()).groupBy(id_col)
            .agg(F.max(F.col(text_col).rlike("[^\\x00-\\x7F]").cast("int")).alias("na"),
                 F.max(F.col(text_col).rlike("[\\r\\n]").cast("int")).alias("nl")))
    doc_stats = docs.agg(F.count(F.lit(1)).alias("n_docs"),
                         F.coalesce(F.sum("na"), F.lit(0)).cast("bigint").alias("n_non_ascii"),
                         F.coalesce(F.sum("nl"), F.lit(0)).cast("bigint").alias("n_with_newline"))
    terms = counts.groupBy("term").agg(F.sum("tf").alias("cf"), F.count(F.lit(1)).alias("df"), F.max("tf").alias("most"))
    term_stats = terms.agg(F.coalesce(F.sum("cf"), F.lit(0)).cast("bigint").alias("n_tokens"),
                           F.coalesce(F.sum("df"), F.lit(0)).cast("bigint").alias("n_pairs"),
                           F.count(F.lit(1)).alias("n_terms"),
                           F.max("most").alias("max_tf"), F.max("df").alias("max_df"))
    return doc_stats.crossJoin(term_stats)


def top_per_group(df: DataFrame, group: str | Sequence[str], order: Sequence[Column], k: int,
                  columns: Sequence[str]) -> DataFrame:
    """Rows ranked 1..k within each group by ``order``, with a gap-free ``rank``.

    A ``row_number() <= k`` filter lets Spark apply a per-partition group
    limit before the shuffle, so a huge group sends at most ``k`` rows per
    map task.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*columns)


def hapax_terms(counts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(term, id)`` for terms occurring exactly once in the whole corpus."""
    return (counts.groupBy("term")
            .agg(F.sum("tf").alias("cf"), F.min(id_col).alias(id_col))
            .where(F.col("cf") == 1).select("term", id_col))


def vector_norms(scores: DataFrame, id_col: str = "doc_id", value_col: str = "tfidf") -> DataFrame:
    """``(id, norm, n_terms)``: Euclidean length of each document's vector."""
    return scores.groupBy(id_col).agg(
        F.sqrt(F.sum(F.col(value_col) * F.col(value_col))).alias("norm"),
        F.count(F.lit(1)).alias("n_terms"))


def case_variants(vocab: DataFrame) -> DataFrame:
    """``(folded, n_variants, variants, cf)`` for lower-case forms shared by 2+ terms.

    A group holds only the case variants of one word, so its list stays
    small whatever the corpus size.
    """
    return (vocab.withColumn("folded", F.lower("term"))
            .groupBy("folded")
            .agg(F.count(F.lit(1)).alias("n_variants"),
                 F.sort_array(F.collect_list("term")).alias("variants"),
                 F.sum("cf").cast("bigint").alias("cf"))
            .where(F.col("n_variants") >= 2))
