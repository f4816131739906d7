"""Pairs of words that stand side by side more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import line_terms, split_lines
from termweave.session import cut_lineage

WORD = r"^[\p{L}\p{Nd}_]"


def neighbouring_words(lines: DataFrame) -> DataFrame:
    """``(first, second, n, n_docs)``: how often two words follow each other in ``lines(doc_id, text)``, and in how many documents.

    Line ends and other terms part words.  Pairs are counted by document
    first, so a pair found all over is combined before it is shuffled.
    """
    pieces = lines.where("doc_id IS NOT NULL").select("doc_id", F.explode(split_lines("text")).alias("piece"))
    terms = pieces.select("doc_id", line_terms("piece").alias("terms")).where(F.size("terms") > 1)
    after = F.slice("terms", F.lit(2), F.size("terms"))
    pair = F.explode(F.arrays_zip(F.slice("terms", F.lit(1), F.size("terms") - 1).alias("first"), after.alias("second")))
    pairs = terms.select("doc_id", pair.alias("pair")).select("doc_id", "pair.first", "pair.second")
    pairs = pairs.where(F.col("first").rlike(WORD) & F.col("second").rlike(WORD))
    return (pairs.groupBy("first", "second", "doc_id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("first", "second").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_docs")))


def collocations(pairs: DataFrame, least_score: float = 10.83, least_docs: int = 2) -> DataFrame:
    """``(first, second, n, n_docs, score)``: the rows of ``neighbouring_words`` that chance does not explain.

    ``score`` is the log-likelihood ratio of the pair against independent
    words; 10.83 is passed by chance once in a thousand.
    """
    pairs = cut_lineage(pairs)
    firsts = pairs.groupBy("first").agg(F.sum("n").alias("row"))
    seconds = pairs.groupBy("second").agg(F.sum("n").alias("column"))
    total = pairs.agg(F.sum("n")).scalar()
    table = pairs.join(firsts, "first").join(seconds, "second").withColumn("total", total.cast("double"))
    n, row, column, everything = (F.col(c) for c in ("n", "row", "column", "total"))

    def part(observed: Column, across: Column, down: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed * everything / (across * down))).otherwise(F.lit(0.0))

    score = 2 * (part(n, row, column) + part(row - n, row, everything - column) + part(column - n, everything - row, column)
                 + part(everything - row - column + n, everything - row, everything - column))
    return (table.where((n * everything > row * column) & (F.col("n_docs") >= least_docs)).withColumn("score", score)
            .where(F.col("score") >= least_score).select("first", "second", "n", "n_docs", "score"))
