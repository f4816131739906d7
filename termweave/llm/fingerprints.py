"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds, modulo a prime, the polynomial hash of every
prefix.  The hash of any span follows from two entries, wherever the span
lies, so spans are compared without reading them, and the longest common
extension of two places is found by binary search.  A document's fingerprint
keeps its whole hash and, for each of 128 classes of short spans, one byte of
the smallest span hash; the share of equal bytes estimates the likeness.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.storage import text_of

PRIME = 2**31 - 1
BASES = (911382323, 972663749)
_INVERSES = tuple(pow(base, -1, PRIME) for base in BASES)
SPAN = 8
CLASSES = 128
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ONE = np.ones(1, dtype=np.uint64)
_POWERS: dict[int, np.ndarray] = {}


def _reduced(values: np.ndarray) -> np.ndarray:
    """``values % PRIME``; for a prime one below a power of two, two folds and a subtraction do it."""
    prime, bits = np.uint64(PRIME), np.uint64(31)
    for _ in range(2):
        values = (values & prime) + (values >> bits)
    return np.minimum(values, values - prime)


def _powers(base: int, count: int) -> np.ndarray:
    """``base ** i % PRIME`` for ``count`` values of i, kept for later texts."""
    held = _POWERS.setdefault(base, _ONE)
    while len(held) < count:
        held = np.concatenate([held, _reduced(held * np.uint64(pow(base, len(held), PRIME)))])
    _POWERS[base] = held
    return held[:count]


class PrefixHashes:
    """Hashes of all prefixes of a text, in code points."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64) + np.uint64(1)
        self.size = len(codes)
        self.prefixes = []
        for base in BASES:
            prefix = np.zeros(self.size + 1, dtype=np.uint64)
            np.cumsum(_reduced(codes * _powers(base, self.size)), out=prefix[1:])
            self.prefixes.append(_reduced(prefix))

    def spans(self, starts: slice, length: int, part: int = 0) -> np.ndarray:
        """Hashes in one base of the spans of ``length`` at places ``starts``."""
        prefix, back = self.prefixes[part], _powers(_INVERSES[part], self.size + 1)
        ends = slice(starts.start + length, starts.stop + length)
        return _reduced((prefix[ends] + np.uint64(PRIME) - prefix[starts]) * back[starts])

    def span(self, start: int, length: int) -> int:
        """The 62-bit hash of one span; equal spans of any texts have equal hashes."""
        first, second = ((int(prefix[start + length]) - int(prefix[start])) * int(_powers(inverse, start + 1)[start]) % PRIME
                         for prefix, inverse in zip(self.prefixes, _INVERSES))
        return first << 31 | second

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many code points from ``start`` on equal those of ``other`` from ``other_start`` on."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, middle) == other.span(other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> str:
        """Sixteen hex digits for the whole text, then two for each class of spans (00: no such span)."""
        length = min(SPAN, self.size)
        hashes = self.spans(slice(0, self.size - length + 1), length) * _MIX
        least = np.full(CLASSES, np.iinfo(np.uint64).max)
        keys = hashes << np.uint64(7)
        few = keys < np.uint64(min(CLASSES * 12 / len(keys), 1 - 2**-20) * 2**64)
        for chosen in (few, ~few):
            np.minimum.at(least, (hashes[chosen] >> np.uint64(57)).astype(np.int64), keys[chosen])
            if (least < np.iinfo(np.uint64).max).all():
                break
        held = np.where(least == np.iinfo(np.uint64).max, 0, (least >> np.uint64(7)) * _MIX % np.uint64(255) + np.uint64(1))
        return f"{self.span(0, self.size):016x}" + held.astype(np.uint8).tobytes().hex()


def likeness(first: str, second: str) -> float:
    """Estimated share of common spans of two fingerprinted texts, 0 to 1; 1 for equal fingerprints."""
    if first == second:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(f[16:]), dtype=np.uint8) for f in (first, second))
    used = (a > 0) | (b > 0)
    return float((a == b)[used].mean())


def _with_following(docs: DataFrame, parts: int) -> DataFrame:
    """``docs`` dealt into ``part`` by ascending id, each part ending with a guest: the next part's first row.

    The last part ends with the very first row.  Only one row of each part
    is looked up and sent twice.
    """
    docs = docs.withColumn("mark", F.xxhash64("text"))
    cuts = np.array(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else [])
    cuts = np.unique(cuts)

    @F.pandas_udf("long")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.fillna(-np.inf).to_numpy(dtype=float), side="right"))

    placed = docs.withColumn("part", part_of("doc_id"))
    firsts = sorted((r["part"], r["first"]["doc_id"], r["first"]["mark"]) for r in placed.groupBy("part")
                    .agg(F.min(F.struct("doc_id", "mark")).alias("first")).collect())
    guests = [(i, m, firsts[at - 1][0]) for at, (_, i, m) in enumerate(firsts)]
    wanted = docs.sparkSession.createDataFrame(guests, "first_id long, first_mark long, part long")
    found = (docs.join(F.broadcast(wanted), F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("mark") == F.col("first_mark")))
             .dropDuplicates(["part"]).select("doc_id", "text", "mark", "part", F.lit(True).alias("guest")))
    return placed.select("doc_id", "text", "mark", "part", F.lit(False).alias("guest")).union(found)


_OUT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, common_prefix long")
_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int64()]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        rows = []
        for doc_id, text, guest in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            text = text.as_py()
            own = PrefixHashes(text)
            mark = own.fingerprint()
            if held:
                rows.append(_compared(*held, text, mark))
            held = None if guest else (doc_id, text, own, mark)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 8, _TYPES)],
                                         names=[c.split()[0] for c in _OUT.split(", ")])


def _compared(doc_id: int | None, text: str, own: PrefixHashes, mark: str, following: str, next_mark: str) -> tuple:
    changed = len(text) // 4
    edited = text[:len(text) - changed] + following[:changed]
    other = PrefixHashes(edited)
    edited_mark = other.fingerprint()
    return (doc_id, len(text), sha256(edited.encode("utf-8")).hexdigest(), mark, edited_mark,
            likeness(mark, edited_mark), likeness(mark, next_mark), own.common_extension(0, other, 0))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every whole text of ``docs`` (``doc_id``, ``text``) and of an edited form of it.

    The edit replaces the last quarter of the code points, rounded down, by
    as many from the start of the next document in ascending id order (all of
    it if it is shorter; after the last comes the first).  ``near_edited`` and
    ``near_next`` are the likeness to the edited text and to the next
    document, ``common_prefix`` how far text and edited text agree.  A null
    text counts as empty; null ids come first; rows repeated with one id stay
    apart, in an order set by their text.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = _with_following(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of("text").alias("text")), parts)
    ordered = rows.repartition("part").sortWithinPartitions("part", "guest", "doc_id", "mark")
    return ordered.select("doc_id", "text", "guest").mapInArrow(_compare, _OUT)
