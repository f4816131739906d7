"""Near-duplicates by SimHash, found completely with covering bit masks.

For radius r there are 2^(r+1) - 1 masks.  Every bit position has a non-zero
code of r+1 bits, and mask v keeps the positions whose code has an odd number
of ones in common with v.  Any r positions leave some v that keeps none of
them, so two fingerprints that differ in at most r bits agree under at least
one mask (covering locality-sensitive hashing, Pagh, SODA 2016).  About half
the bits stay in each mask, which keeps unrelated fingerprints apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.storage import stored, text_of
from termweave.operators.components import connected_components

SEED = 42
#: Largest group of fingerprints compared pair by pair, in the memory of one task.
MAX_COMPARED = 2048


def _fingerprint(text: str | None, words: int) -> int:
    from xxhash import xxh64_intdigest

    found = (text or "").encode("utf-8").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()[words - 1:] or [len(joined)]
    counts, total = np.zeros(64, dtype=np.int64), len(ends)
    for at in range(0, total, 1 << 16):
        part = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[at:], ends[at:at + (1 << 16)])]
        bits = np.unpackbits(np.array(part, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``docs`` with a 64-bit ``fingerprint`` of each whole ``text``.

    A-Z are lower-cased, words are split at ASCII white space, and every run
    of ``words`` words counts, repeats included, with its XXH64.  A bit is set
    if it is set in over half the hashes.  A shorter text is one run; a text
    without words, empty or null has fingerprint 0.
    """
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, words) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", fingerprint(text_of("text")))


def covering_masks(radius: int) -> list[int]:
    """The 64-bit masks of which at least one hides any ``radius`` positions."""
    codes = (1 << (radius + 1)) - 1
    return [sum(1 << i for i in range(64) if ((i % codes + 1) & v).bit_count() % 2) for v in range(1, codes + 1)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _link_groups(radius: int) -> Callable:
    """Links that join, within each group of equal keys, everything that pairs within ``radius`` join."""
    def link(prints: np.ndarray) -> list[tuple[int, int]]:
        found, todo = [], np.arange(len(prints))
        while len(todo):
            reached, todo = [todo[0]], todo[1:]
            while reached and len(todo):
                at = reached.pop()
                near = np.bitwise_count((prints[todo] ^ prints[at]).view(np.uint64)) <= radius
                found += [(int(prints[at]), int(p)) for p in prints[todo[near]]]
                reached += todo[near].tolist()
                todo = todo[~near]
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_keys, rest = np.zeros((0, 2), np.int64), np.zeros(0, np.int64)
        for batch in batches:
            keys = np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]).astype(np.int64)
            keys, prints = np.concatenate([rest_keys, keys]), np.concatenate([rest, batch.column(2).to_numpy()])
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            last = cuts[-1] if len(cuts) else 0
            yield _links([p for g in np.split(prints[:last], cuts[:-1]) if len(g) > 1 for p in link(g)])
            rest_keys, rest = keys[last:], prints[last:]
        yield _links(link(rest))

    return run


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    both = np.array(pairs, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])


def _midpoints(prints: DataFrame, radius: int) -> DataFrame:
    """Links for crowded groups without comparing pairs, for an even ``radius``.

    Two fingerprints are within the radius exactly if some third value is
    within half of it from both.  Every fingerprint is sent to all values
    within that half; what meets at a value is linked to the smallest there.
    A value is met by a bounded number of fingerprints.
    """
    flips = [_signed(sum(1 << i for i in bits)) for n in range((radius + 1) // 2 + 1)
             for bits in combinations(range(64), n)]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in np.array_split(batch.column(0).to_numpy(), batch.num_rows // 64 + 1):
                yield pa.RecordBatch.from_arrays(
                    [pa.array((part[:, None] ^ np.array(flips, np.int64)).ravel()),
                     pa.array(np.repeat(part, len(flips)))], names=["middle", "fingerprint"])

    met = prints.select("fingerprint").mapInArrow(spread, "middle long, fingerprint long")
    least = met.groupBy("middle").agg(F.min("fingerprint").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = met.join(least, "middle").select(F.col("fingerprint").alias("a"), "b").where("a != b").distinct()
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)


def near_links(prints: DataFrame, radius: int = 4, max_compared: int = MAX_COMPARED) -> DataFrame:
    """``(a, b)``: links that connect all distinct fingerprints at ``radius`` or fewer differing bits.

    Not every such pair is listed, but every one is connected by links, each
    of which is itself within the radius.  Groups of over ``max_compared``
    fingerprints under one mask are linked through midpoints instead.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    masks = F.array(*[F.struct(F.lit(i).cast("long").alias("mask"), F.lit(_signed(m)).alias("bits"))
                      for i, m in enumerate(covering_masks(radius))])
    keyed = (prints.select("fingerprint", F.explode(masks).alias("m"))
             .select("m.mask", F.col("fingerprint").bitwiseAND(F.col("m.bits")).alias("key"), "fingerprint"))
    sizes = keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    crowded = stored(sizes.where(F.col("n") > max_compared).select("mask", "key"), "crowded-keys")
    if crowded.isEmpty():
        few, many = keyed, None
    else:
        few = keyed.join(crowded, ["mask", "key"], "left_anti")
        many = keyed.join(crowded, ["mask", "key"]).select("fingerprint").distinct()
    links = (few.repartition("mask", "key").sortWithinPartitions("mask", "key")
             .mapInArrow(_link_groups(radius), "a long, b long"))
    return links.distinct() if many is None else links.union(_midpoints(many, radius)).distinct()


def near_duplicate_groups(docs: DataFrame, radius: int = 4, words: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``docs`` (``doc_id``, ``text``).

    Documents whose fingerprints differ in at most ``radius`` bits are linked,
    and ``component_id`` is the smallest ``doc_id`` reachable over links,
    itself included.  Equal fingerprints are handled once.  A null id counts
    only where a group has no other, and then gives a null component.
    """
    marked = stored(fingerprints(docs.select("doc_id", "text"), words).select("doc_id", "fingerprint"), "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    parts = connected_components(near_links(prints, radius), "a", "b")
    joined = (prints.join(parts, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("part")))
    roots = joined.groupBy("part").agg(F.min("least").alias("component_id"))
    classes = stored(joined.join(roots, "part").select("fingerprint", "component_id"), "fingerprint-classes")
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, radius: int = 4, words: int = 4) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest ``doc_id``.

    All columns are kept.  Rows that share the id that stays are all kept:
    they are one document.  Rows with a null id stay only as a group of their own.
    """
    groups = near_duplicate_groups(docs, radius, words)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi").select(*docs.columns)
