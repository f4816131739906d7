"""Did you mean: the most similar word that occurs, within two edits.

Two words at most two edits apart share a form with up to two letters left
out, so an index of such forms finds every candidate by an equi-join.  Long
words have too many forms; of three pieces of one, though, two edits leave one
whole, at most two places away, so long words are indexed by their pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
#: Words up to this length are looked up by shorter forms, longer ones by pieces.
LONGEST_BY_FORMS = 16


def _without_one(word: Column) -> Column:
    """All forms of ``word`` with one letter left out."""
    return F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))


def _forms(word: Column) -> Column:
    """``word`` and its forms with one or two letters left out."""
    once = F.when(F.length(word) > 0, _without_one(word)).otherwise(F.array(F.lit("")))
    twice = F.flatten(F.transform(F.filter(once, lambda form: F.length(form) > 0), _without_one))
    return F.array_distinct(F.concat(F.array(word), once, twice))


def _pieces(word: Column, shifts: tuple[int, ...]) -> Column:
    """Pieces of five letters that start at letters 1, 6 and 11, and at those moved by ``shifts``, each with its place."""
    return F.array_distinct(F.filter(F.array(*[
        F.when(F.lit(start + shift > 0), F.concat(F.lit(f"{start} "), F.substring(word, start + shift, 5)))
        for start in (1, 6, 11) for shift in shifts]), lambda piece: piece.isNotNull()))


def suggest_words(words: DataFrame, corpus: DataFrame) -> DataFrame:
    """``(word, suggestion, edits)`` for ``words(word)`` that are not among ``corpus(term, cf)``.

    Edits insert, delete or replace one letter of the lower-cased words; up to
    two are allowed, and fewer than the word has letters.  The suggestion
    needs the fewest edits; of several, it is the word that occurs most often,
    then the smallest.  Words without one are left out.
    """
    unknown = (words.join(corpus.select(F.col("term").alias("word")), "word", "left_anti")
               .select("word", F.lower("word").alias("folded")))
    known = corpus.select("term", "cf", F.lower("term").alias("form"))
    asked, near = F.length("folded"), F.length("form")
    by_forms = (unknown.where(asked <= LONGEST_BY_FORMS).select("word", "folded", F.explode(_forms(F.col("folded"))).alias("key"))
                .join(known.where(near <= LONGEST_BY_FORMS + EDITS).select("*", F.explode(_forms(F.col("form"))).alias("key")), "key"))
    shifts = tuple(range(-EDITS, EDITS + 1))
    by_pieces = (unknown.where(asked > LONGEST_BY_FORMS).select("word", "folded", F.explode(_pieces(F.col("folded"), (0,))).alias("key"))
                 .join(known.where(near > LONGEST_BY_FORMS - EDITS).select("*", F.explode(_pieces(F.col("form"), shifts)).alias("key")), "key"))
    pairs = by_forms.union(by_pieces).where(F.abs(asked - near) <= EDITS).select("word", "folded", "term", "cf", "form").distinct()
    edits = F.levenshtein("folded", "form", EDITS)
    close = pairs.withColumn("edits", edits).where((F.col("edits") >= 0) & (F.col("edits") < asked))
    best = F.min(F.struct("edits", (-F.col("cf")).alias("often"), "term")).alias("best")
    return close.groupBy("word").agg(best).select("word", F.col("best.term").alias("suggestion"), "best.edits")
