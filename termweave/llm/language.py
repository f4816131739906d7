"""Language identification by words first, letters second.

A word seen in training is scored by its log frequency in each language.  A
word that was not falls back to the longest of its character n-grams that
were seen, and so on down to single letters.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.storage import stored, text_of

#: Longest character n-gram; words are framed by blanks.
LONGEST = 5
#: Weight of an unseen word's letters beside a known word.
BACKOFF_WEIGHT = 0.4
_LETTERS = re.compile(r"[^\W\d_]+")
_REMEMBERED = 500_000


class Frequencies:
    """Centred log frequencies by language of words, or of n-grams of one length, found by their hashes."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, totals: np.ndarray, size: int):
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        shares = np.log((counts[order] + 0.5) / (totals + 0.5 * size))
        self.weights = (shares - shares.mean(axis=1, keepdims=True)).astype(np.float32)

    def rows(self, items: list[str]) -> np.ndarray:
        """The row of ``weights`` of each item, or -1."""
        if not len(self.hashes) or not items:
            return np.full(len(items), -1)
        hashes = np.fromiter((xxhash.xxh64_intdigest(i.encode(), 42) for i in items), np.uint64, len(items)).view(np.int64)
        at = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)


class LanguageModel:
    """Frequencies of known words, ``tables[0]``, and of n-grams, ``tables[n]``."""

    def __init__(self, languages: list[str], tables: list[Frequencies]):
        self.languages, self.tables = languages, tables
        self.forget()

    def forget(self) -> None:
        """Drop the remembered tokens."""
        self.known: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.languages) + 1))

    def _word_scores(self, words: list[str]) -> np.ndarray:
        """Scores of lower-case words by language; zeros for one without any known letter."""
        scores = np.zeros((len(words), len(self.languages)))
        rows = self.tables[0].rows(words)
        scores[rows >= 0] = self.tables[0].weights[rows[rows >= 0]]
        left = np.flatnonzero(rows < 0)
        for n in range(LONGEST, 0, -1):
            grams, owners = [], []
            for at in left.tolist():
                framed = f" {words[at]} " if n > 1 else words[at]
                grams += [framed[i:i + n] for i in range(len(framed) - n + 1)]
                owners += [at] * (len(framed) - n + 1)
            rows, owners = self.tables[n].rows(grams), np.array(owners, dtype=int)
            rows, owners = rows[rows >= 0], owners[rows >= 0]
            found = np.bincount(owners, minlength=len(words))
            np.add.at(scores, owners, self.tables[n].weights[rows] * (BACKOFF_WEIGHT / found[owners])[:, None])
            left = left[found[left] == 0]
        return scores

    def _learn(self, tokens: list[str]) -> None:
        """Score blank-separated tokens; the last number counts their words."""
        words, owners = [], []
        for at, token in enumerate(tokens):
            found = [word for word in _LETTERS.findall(token.lower()) if any(map(str.isalpha, word))]
            words += found
            owners += [at] * len(found)
        new = np.zeros((len(tokens), len(self.languages) + 1))
        np.add.at(new[:, :-1], owners, self._word_scores(words))
        new[:, -1] = np.bincount(owners, minlength=len(tokens)) if owners else 0
        first = len(self.known)
        while first + len(new) > len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[first:first + len(new)] = new
        self.known.update(zip(tokens, range(first, first + len(new))))

    def predict(self, text: str | None) -> tuple[str, float]:
        """``(language, probability)`` of a whole text; ``('und', 0.0)`` without any letter or known language."""
        tokens = (text or "").split()
        if not tokens or not self.languages:
            return "und", 0.0
        rows = list(map(self.known.get, tokens))
        if None in rows:
            if len(self.known) > _REMEMBERED:
                self.forget()
            self._learn(list({t for t in tokens if t not in self.known}))
            rows = list(map(self.known.get, tokens))
        total = self.scores[rows].sum(axis=0)
        if not total[-1]:
            return "und", 0.0
        odds = total[:-1] / total[-1] ** 0.5
        chance = np.exp(odds - odds.max())
        best = int(np.argmax(chance))
        return self.languages[best], float(chance[best] / chance.sum())


def train_language_model(docs: DataFrame, docs_per_language: int = 2_000, least: int = 3) -> LanguageModel:
    """Count words and n-grams by language in labelled ``docs`` (``text``, ``lang``).

    Whole texts of about ``docs_per_language`` documents of each language are
    counted, drawn by a hash of the text, or all if it has fewer; so a rare
    language is learnt however large the others grow.  Words and n-grams seen
    fewer than ``least`` times are left to the shorter n-grams and never leave
    Spark.  Languages are ranked alike however many documents each has.
    Without a labelled text the model knows no language.
    """
    rows = docs.where("text IS NOT NULL AND lang IS NOT NULL").select(F.col("lang").cast("string"), "text")
    rows = rows.withColumn("place", F.pmod(F.xxhash64("text"), F.lit(1_000_000)))
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("size"), F.min("place").alias("first"))
    drawn = rows.join(F.broadcast(sizes), "lang").where(
        (F.col("place") < 1_000_000 * docs_per_language / F.col("size")) | (F.col("place") == F.col("first")))
    words = stored(drawn.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word != ''")
                   .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")), "words-by-language")
    languages = sorted(row.lang for row in words.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], [])
    framed = F.concat(F.lit(" "), "word", F.lit(" "))
    grams = [F.regexp_extract_all(framed if n > 1 else F.col("word"), F.lit(f"(?=(.{{{n}}}))"), F.lit(1)) for n in range(1, LONGEST + 1)]
    items = [F.array_distinct(F.transform(found, lambda item: F.xxhash64(item))) for found in (F.array("word"), *grams)]
    counts = (words.select("lang", "n", F.posexplode(F.array(*items)).alias("length", "items"))
              .select("lang", "n", "length", F.explode("items").alias("item")).groupBy("length", "item")
              .agg(*[F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)]))
    counts, each = stored(counts, "ngrams-by-language"), [f"n{i}" for i in range(len(languages))]
    totals = {row.length: row for row in counts.groupBy("length").agg(F.count(F.lit(1)).alias("size"), *[F.sum(c).alias(c) for c in each]).collect()}
    kept = counts.where(" + ".join(each) + f" >= {least}").toPandas()
    tables = []
    for length in range(LONGEST + 1):
        some, total = kept[kept["length"] == length], totals.get(length)
        tables.append(Frequencies(some["item"].to_numpy(dtype=np.int64), some[each].to_numpy(dtype=float),
                                  np.array([total[c] if total else 0 for c in each]), total["size"] if total else 0))
    return LanguageModel(languages, tables)


def predicted_language(spark: SparkSession, model: LanguageModel) -> Column:
    """``(lang_pred, score)`` of the column ``text``, read whole; ``und`` and 0 for null or without a letter."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text_of("text"))
