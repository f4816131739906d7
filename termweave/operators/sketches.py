"""One-pass estimates for corpora too large for exact per-term state."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import text_terms
from termweave.session import cut_lineage


def distinct_terms_estimate(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(n_terms_est)``: HyperLogLog++ estimate of the vocabulary size."""
    return tokens.agg(F.approx_count_distinct("term", rsd=rsd).cast("bigint").alias("n_terms_est"))


def document_frequency_sketch(corpus: DataFrame, epsilon: float = 0.001, delta: float = 0.01,
                              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(term, df_est)``: count-min estimates of document frequency.

    Each row's distinct terms are taken within the row (no shuffle), each
    adds one to ``depth`` hashed cells, and the cell totals (``depth x
    width`` rows, a size fixed by ``epsilon`` and ``delta``, not by the
    data) are broadcast back to the distinct terms.  Estimates never fall
    below the true count and exceed it by more than ``epsilon * P`` (P =
    term-document pairs) with probability below ``delta`` per term.  A
    document split over several rows is counted once per row holding the
    term, which can only raise estimates.
    """
    width = int(math.ceil(math.e / epsilon))
    depth = int(math.ceil(math.log(1.0 / delta)))
    pairs = (corpus.where(F.col(id_col).isNotNull())
             .select(F.explode(F.array_distinct(text_terms(text_col))).alias("term")))
    rows = F.array(*[F.lit(i) for i in range(depth)])
    cell = F.pmod(F.xxhash64("row", "term"), F.lit(width)).cast("int").alias("cell")

    def hashed(terms: DataFrame) -> DataFrame:
        return terms.select("term", F.explode(rows).alias("row")).select("term", "row", cell)

    cells = hashed(pairs).groupBy("row", "cell").agg(F.count(F.lit(1)).alias("n"))
    return (hashed(pairs.distinct()).join(F.broadcast(cells), ["row", "cell"])
            .groupBy("term").agg(F.min("n").alias("df_est")))


def _heavy_hitters(k: int):
    """Misra-Gries summary of a partition's terms, kept to ``k`` counters per batch."""

    def summarize(batches):
        counts: dict[str, int] = {}
        total = 0
        for pdf in batches:
            total += len(pdf)
            for term, n in pdf["term"].value_counts().items():
                counts[term] = counts.get(term, 0) + int(n)
            if len(counts) > k:
                cut = sorted(counts.values(), reverse=True)[k]
                counts = {t: c - cut for t, c in counts.items() if c > cut}
        rows = [(t, c, 0) for t, c in counts.items()]
        rows.append((None, 0, total))
        yield pd.DataFrame(rows, columns=["term", "count", "n"])

    return summarize


def heavy_terms(tokens: DataFrame, share: float = 0.001, k: int = 10000) -> DataFrame:
    """``(term, cf_est)``: terms making up at least ``share`` of all occurrences.

    Each partition keeps a Misra-Gries summary of at most ``k`` counters
    (one pass, memory bounded by ``k``) and reports its token total.
    Summaries merge by summing; every estimate undercounts by at most
    ``T / (k + 1)`` and never overcounts.  Terms are kept when the estimate
    reaches ``share - 1/(k+1)`` of ``T``, so no term at or above ``share``
    is missed and none much below it is reported.
    """
    summaries = tokens.select("term").mapInPandas(_heavy_hitters(k), "term string, count long, n long")
    # The summaries (at most k rows per partition) are stored once, so the
    # tokens are read in a single pass for both the total and the counts.
    summaries = cut_lineage(summaries)
    total = summaries.agg(F.sum("n")).scalar()
    merged = (summaries.where(F.col("term").isNotNull())
              .groupBy("term").agg(F.sum("count").alias("cf_est")))
    threshold = total.cast("double") * F.lit(share - 1.0 / (k + 1))
    return merged.where(F.col("cf_est") >= threshold)


def length_quantiles(lengths: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000,
                     col: str = "n_tokens") -> DataFrame:
    """``(q, <col>_q)``: approximate quantiles, rank error about 1/accuracy."""
    arr = F.percentile_approx(col, list(qs), accuracy).alias("v")
    qarr = F.array(*[F.lit(float(q)) for q in qs]).alias("q")
    zipped = lengths.agg(arr).select(F.arrays_zip(qarr, F.col("v")).alias("z"))
    return zipped.select(F.explode("z").alias("e")).select(
        F.col("e.q").alias("q"), F.col("e.v").cast("bigint").alias(f"{col}_q"))


def daily_summaries(tokens: DataFrame, precision: int = 14) -> DataFrame:
    """``(day, terms, docs)``: HyperLogLog sketches of each day's terms and documents, from ``tokens(day, doc_id, term)``.

    Each is at most ``2 ** precision`` bytes, however much was written that
    day; the standard error is about ``1 / sqrt(2 ** precision)``.
    """
    return tokens.groupBy("day").agg(F.hll_sketch_agg("term", precision).alias("terms"), F.hll_sketch_agg("doc_id", precision).alias("docs"))


def rolling_estimates(summaries: DataFrame, days: int = 7) -> DataFrame:
    """``(day, n_terms_est, n_terms_week_est, n_docs_week_est)`` from ``daily_summaries``, whose sketches are united.

    A term or document of several days counts once in the ``days`` that end
    with each day of the summaries.
    """
    later = summaries.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "terms", "docs")
    united = later.groupBy("day").agg(*[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in ("terms", "docs")])
    own = summaries.select("day", F.hll_sketch_estimate("terms").alias("n_terms_est"))
    return own.join(united, "day").select("day", "n_terms_est", F.col("terms").alias("n_terms_week_est"), F.col("docs").alias("n_docs_week_est"))
