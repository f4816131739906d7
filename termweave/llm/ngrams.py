"""Text probabilities from word-pair counts held in a log-frequency Bloom filter.

Spark counts all words and pairs of neighbouring words.  A count is rounded to
a level, a whole power of ``STEP``, and an item of level three enters the
filter three times, as (item, 1), (item, 2) and (item, 3).  A reader asks for
level after level until one is missing; the last one found gives the count.
So one filter of about 12 bits an entry holds all counts, without the words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from termweave.llm.storage import stored, text_of

STEP = 1.5
BITS_PER_ENTRY = 12
#: The filter is made of blocks of 65,536 bits; an item has all its bits in one block.
BLOCK_BYTES = 8192
#: Blocks that are sent to the workers at once (256 MB); a larger filter is read part by part.
BLOCKS_AT_ONCE = 1 << 15
#: Pairs seen less often are not kept; words all are.
LEAST_PAIRS = 2
#: Weight of a word's own probability beside what followed the word before it.
PRIOR = 50.0
#: Words of at least this share of all tokens, a million at most, have their exact counts sent to the workers.
FREQUENT = 1e-6
#: Bytes of text that a task counts and scores at a time.
COUNTED_AT_ONCE, SCORED_AT_ONCE = 1 << 25, 1 << 22
#: Stands for the end of a text, and for what precedes its first word.
END = b""


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers with every bit depending on all bits of the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def token_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of ``texts``, one text after the other, and the number of each."""
    tokens, sizes = [], []
    for text in texts:
        words = (text or "").encode().lower().split()
        tokens += words
        tokens.append(END)
        sizes.append(len(words) + 1)
    codes, words = pd.factorize(np.fromiter(tokens, dtype=object, count=len(tokens)))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    return hashes[codes], np.array(sizes)


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """Hashes of each token with the one before it; every text begins after an end."""
    before = np.roll(tokens, 1)
    return _mixed(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def levels_of(counts: np.ndarray) -> np.ndarray:
    """The level of each count: one for 1, and one more for each factor of ``STEP``."""
    return 1 + np.floor(np.log(counts) / np.log(STEP) + 1e-9).astype(int)


def _typical_counts() -> np.ndarray:
    """For every level, the middle of the counts it stands for; 0 for none."""
    limits = np.ceil(STEP ** np.arange(0, 105) - 1e-6)
    return np.concatenate([[0], (limits[:-1] + limits[1:] - 1) / 2])


TYPICAL = _typical_counts()


def _bits(items: np.ndarray, level: int | np.ndarray) -> list[np.ndarray]:
    """Four places in a block for each item at a level."""
    drawn = _mixed(items + np.asarray(level, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    return [((drawn >> np.uint64(16 * i)) & np.uint64(0xFFFF)).astype(np.int64) for i in range(4)]


def _block(items: np.ndarray, blocks: int) -> np.ndarray:
    return (items.view(np.int64) % blocks).astype(np.int64)


class CountFilter:
    """Blocks ``first`` and following of a filter of ``blocks`` blocks."""

    def __init__(self, blocks: int, first: int, content: np.ndarray):
        self.blocks, self.first, self.content = blocks, first, content

    def levels(self, items: np.ndarray) -> np.ndarray:
        """The level of each item; 0 if it is unknown or in another part of the filter."""
        items, places = np.unique(items, return_inverse=True)
        found = np.zeros(len(items), dtype=np.uint8)
        start = _block(items, self.blocks) - self.first
        left = np.flatnonzero((start >= 0) & (start < len(self.content) // BLOCK_BYTES))
        start, level = start * BLOCK_BYTES, 1
        while len(left):
            held = np.ones(len(left), dtype=bool)
            for bit in _bits(items[left], level):
                held &= (self.content[start[left] + (bit >> 3)] >> (bit & 7).astype(np.uint8)) & 1 == 1
            left = left[held]
            found[left] = level
            level += 1
        return found[places]


def _shares(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Batches cut where their texts come to ``size`` bytes, so that memory does not depend on how long texts are."""
    for batch in batches:
        share = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)) // size
        cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), len(batch)]
        yield from (batch.slice(start, end - start) for start, end in zip(cuts, cuts[1:]) if end > start)


@dataclass
class TextModel:
    """What ``score_texts`` needs: exact word counts, frequent ones among them, and the filter's parts."""

    words: DataFrame
    tokens: int
    distinct: int
    frequent: Broadcast
    parts: list[Callable[[], Broadcast]]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and pairs of each batch with their number."""
    for batch in _shares(batches, COUNTED_AT_ONCE):
        tokens, _ = token_hashes(batch.column("text").to_pylist())
        for pair, items in enumerate((tokens, pair_hashes(tokens))):
            found, n = np.unique(items, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), pair == 1)), pa.array(found.view(np.int64)), pa.array(n)],
                                             ["pair", "item", "n"])


def _filter_part(counts: DataFrame, blocks: int, first: int, size: int) -> Broadcast:
    """Blocks ``first`` to ``first + size - 1`` made in Spark, one task for each share of them, and sent to all workers."""
    block = F.pmod("item", F.lit(blocks))

    @F.pandas_udf("binary")
    def fill(items: pd.Series, n: pd.Series) -> bytes:
        levels, bits = levels_of(n.to_numpy()), np.zeros(BLOCK_BYTES * 8, dtype=np.uint8)
        entries = np.repeat(items.to_numpy(dtype=np.int64).view(np.uint64), levels)
        level = np.arange(len(entries)) - np.repeat(np.cumsum(levels) - levels, levels) + 1
        for bit in _bits(entries, level):
            bits[bit] = 1
        return np.packbits(bits, bitorder="little").tobytes()

    content = np.zeros(size * BLOCK_BYTES, dtype=np.uint8)
    made = counts.withColumn("block", block).where(F.col("block").between(first, first + size - 1)).groupBy("block").agg(
        fill("item", "n").alias("bits"))
    for row in made.collect():
        at = (row.block - first) * BLOCK_BYTES
        content[at:at + BLOCK_BYTES] = np.frombuffer(row.bits, dtype=np.uint8)
    return counts.sparkSession.sparkContext.broadcast(CountFilter(blocks, first, content))


def train_text_model(docs: DataFrame, blocks_at_once: int = BLOCKS_AT_ONCE) -> TextModel:
    """Count words and pairs in the whole column ``text``, lower-cased in A-Z; null counts as empty.

    Words are told apart by 64-bit hashes.  The filter grows with the corpus
    and is built in parts of ``blocks_at_once`` blocks.
    """
    counts = docs.select(text_of("text").alias("text")).mapInArrow(_counted, "pair boolean, item long, n long")
    counts = counts.groupBy("pair", "item").agg(F.sum("n").alias("n")).where(f"NOT pair OR n >= {LEAST_PAIRS}")
    counts = stored(counts, "ngram-counts")
    words = counts.where("NOT pair").select("item", "n")
    level = 1 + F.floor(F.log("n") / float(np.log(STEP)))
    size = counts.agg(F.sum(level).alias("entries"), F.sum(F.when(~F.col("pair"), F.col("n"))).alias("tokens"),
                      F.count_if(~F.col("pair")).alias("distinct")).first()
    tokens, blocks = size.tokens or 0, 1 + (size.entries or 0) * BITS_PER_ENTRY // (BLOCK_BYTES * 8)
    frequent = words.where(F.col("n") >= max(1.0, FREQUENT * tokens)).orderBy("item").toPandas()
    frequent = frequent["item"].to_numpy(dtype=np.int64), np.log10(frequent["n"].to_numpy(dtype=float) + 0.5)

    def part(first: int) -> Callable[[], Broadcast]:
        return lambda: _filter_part(counts.select("item", "n"), blocks, first, min(blocks_at_once, blocks - first))

    return TextModel(words, tokens, size.distinct, docs.sparkSession.sparkContext.broadcast(frequent),
                     [part(first) for first in range(0, blocks, blocks_at_once)])


def _log_probabilities(levels: np.ndarray, pairs: np.ndarray, total: int, distinct: int) -> np.ndarray:
    """log10 of each token's probability after the one before it, from the levels of tokens and pairs."""
    count, before = TYPICAL[levels], TYPICAL[np.roll(levels, 1)]
    alone = (count + 0.5) / (total + 0.5 * (distinct + 1))
    together = np.minimum(TYPICAL[pairs], np.minimum(before, count))
    return np.log10((together + PRIOR * alone) / (before + PRIOR))


def score_texts(docs: DataFrame, model: TextModel) -> DataFrame:
    """``docs`` without ``text``, with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the text with its end;
    ``base_score`` that of its words on their own, from exact counts.  Exact
    counts of rare words come by a join; those of frequent ones are at hand.
    The other columns keep their names unless they clash with these.
    """
    total, distinct, frequent = model.tokens, model.distinct, model.frequent
    kept = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*kept).alias("row"), text_of("text").alias("text"), F.lit(b"").alias("levels"))

    def read(batch: pa.RecordBatch, part: Broadcast) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens and sizes of a batch, and the levels of tokens and pairs found so far."""
        tokens, sizes = token_hashes(batch.column("text").to_pylist())
        levels = np.stack([part.value.levels(tokens), part.value.levels(pair_hashes(tokens))])
        earlier = b"".join(batch.column("levels").to_pylist())
        return tokens, sizes, np.maximum(levels, np.frombuffer(earlier, np.uint8).reshape(-1, 2).T) if earlier else levels

    def look_up(part: Broadcast) -> Callable:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _shares(batches, SCORED_AT_ONCE):
                _, sizes, levels = read(batch, part)
                cuts = np.split(levels.T, np.cumsum(sizes)[:-1])
                yield batch.set_column(2, "levels", pa.array([c.tobytes() for c in cuts], pa.binary()))
        return add

    def finish(part: Broadcast) -> Callable:
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items, logs = frequent.value
            for batch in _shares(batches, SCORED_AT_ONCE):
                tokens, sizes, levels = read(batch, part)
                starts = np.cumsum(sizes) - sizes
                chances = _log_probabilities(levels[0], levels[1], total, distinct)
                found = np.searchsorted(items, tokens.view(np.int64)).clip(max=max(len(items) - 1, 0))
                known = items[found] == tokens.view(np.int64) if len(items) else np.zeros(len(tokens), dtype=bool)
                base = np.where(known, logs[found], 0.0) if len(items) else np.zeros(len(tokens))
                rare = np.concatenate([[0], np.cumsum(~known)])[np.append(starts, len(tokens))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array(sizes), pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                     pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(chances, starts)),
                     pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(tokens[~known].view(np.int64)))],
                    ["row", "n_tokens", "known", "base", "score", "rare"])
        return score

    for make in model.parts[:-1]:
        part = make()
        rows = stored(rows.mapInArrow(look_up(part), rows.schema), "ngram-levels")
        part.unpersist()
    out = rows.select("row").schema.add("n_tokens", "long").add("known", "long").add("base", "double").add("score", "double").add(
        "rare", ArrayType(LongType()))
    scored = rows.mapInArrow(finish(model.parts[-1]()), out).withColumn("id", F.monotonically_increasing_id())
    scored = stored(scored, "text-scores")
    rare = scored.select("id", F.explode("rare").alias("item")).join(model.words, "item")
    rare = rare.groupBy("id").agg(F.sum(F.log10(F.col("n") + 0.5)).alias("more"), F.count(F.lit(1)).alias("found"))
    known = F.col("known") + F.coalesce("found", F.lit(0))
    base = (F.col("base") + F.coalesce("more", F.lit(0.0)) + (F.col("n_tokens") - known) * float(np.log10(0.5))
            - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1))))
    return scored.join(rare, "id", "left").select(
        "row.*", "n_tokens", known.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
