"""Packing documents into training sequences of a fixed token capacity.

Best-two-fit on lengths: a sequence is filled greedily with the longest
pieces that fit; then its smallest piece is given back if two other unpacked
pieces fill the widened gap more tightly.  All that decides the packing is
how many pieces there are of each length, a table of at most ``capacity``
rows.  The plan made from it says, for every length, where the n-th piece of
that length goes; pieces are numbered in Spark and take their places, so no
piece passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave.llm.storage import stored, text_of
from termweave.llm.tokens import WordEncoder

_PIECES = "doc_id long, piece int, start long, length long, ids binary"


def cut_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: every whole text encoded, ended and cut where it must be.

    Only documents of more than ``capacity`` tokens, the end id included, are
    cut.  ``ids`` are little-endian unsigned 32-bit integers.  A null text
    counts as empty and gives one piece holding the end id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(tokenizer_json)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py()), encoder.dtype.type(end_id)).astype("<u4")
                rows += [(doc_id, at // capacity, at, min(capacity, len(ids) - at), ids[at:at + capacity].tobytes())
                         for at in range(0, len(ids), capacity)]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)],
                names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), text_of("text").alias("text")).mapInArrow(cut, _PIECES)


def _fill(counts: np.ndarray, gap: int) -> dict[int, int]:
    """Greedy filling: the longest piece that fits, again and again; ``counts`` is not changed."""
    taken: dict[int, int] = {}
    free = np.flatnonzero(counts[:gap + 1])
    while gap and len(free := free[free <= gap]):
        length = int(free[-1])
        n = min(int(counts[length]), gap // length)
        taken[length] = n
        gap -= n * length
        free = free[:-1]
    return taken


def _two_for_one(counts: np.ndarray, taken: dict[int, int], capacity: int) -> dict[int, int]:
    """Replace the smallest piece by two unpacked ones if they leave a smaller gap."""
    gap = capacity - sum(length * n for length, n in taken.items())
    smallest = min(taken)
    if not gap or sum(taken.values()) < 2:
        return taken
    left = counts.copy()
    for length, n in taken.items():
        left[length] -= n
    room = gap + smallest
    lengths = np.flatnonzero(left[:room + 1])
    if not len(lengths):
        return taken
    place = np.searchsorted(lengths, room - lengths, side="right") - 1
    other = np.where(place >= 0, lengths[np.maximum(place, 0)], 0)
    alone = (other == lengths) & (left[lengths] < 2)
    other = np.where(alone, np.where(place > 0, lengths[np.maximum(place - 1, 0)], 0), other)
    total = np.where(other > 0, lengths + other, 0)
    best = int(np.argmax(total))
    if total[best] <= smallest:
        return taken
    taken = dict(taken)
    taken[smallest] -= 1
    for length in (int(lengths[best]), int(other[best])):
        taken[length] = taken.get(length, 0) + 1
    return {length: n for length, n in taken.items() if n}


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go: runs of equal places.

    A row says that the pieces of ``length`` numbered from ``first`` on, ``each``
    to a sequence, fill the sequences from ``sequence`` on, at ``offset``.
    While no length runs out, the next sequence is filled like the last one,
    so equal sequences are planned at once and the rows depend on the number
    of lengths, not of pieces.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    used = np.zeros(capacity + 1, dtype=np.int64)
    rows, sequence = [], 0
    while left.any():
        taken = _two_for_one(left, _fill(left, capacity), capacity)
        times = min(int(left[length]) // n for length, n in taken.items())
        offset = 0
        for length, n in sorted(taken.items(), reverse=True):
            rows.append((length, int(used[length]), n, sequence, offset))
            offset += length * n
            used[length] += n * times
            left[length] -= n * times
        sequence += times
    plan = pd.DataFrame(rows, columns=["length", "first", "each", "sequence", "offset"], dtype="int64")
    return plan.sort_values(["length", "first"], ignore_index=True)


def _placer(plan: pd.DataFrame) -> Callable:
    span = int(plan["first"].max() if len(plan) else 0) + 1
    lengths, first, each = (plan[c].to_numpy() for c in ("length", "first", "each"))
    sequence, offset = plan["sequence"].to_numpy(), plan["offset"].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        size, n = length.to_numpy(), number.to_numpy()
        row = np.searchsorted(lengths * span + first, size * span + np.minimum(n, span - 1), side="right") - 1
        ahead = n - first[row]
        return pd.DataFrame({"sequence_id": sequence[row] + ahead // each[row],
                             "offset": offset[row] + ahead % each[row] * size})

    return place


def pack(pieces: DataFrame, capacity: int = 2048, rows_per_group: int = 10_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: few sequences of at most ``capacity`` tokens.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; other columns are
    kept.  Offsets in a sequence leave no gap.  Pieces of one length are
    numbered in groups of about ``rows_per_group``, so a length that many
    pieces share is spread over many tasks.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = stored(pieces.select(*columns), "pieces")
    sizes = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    if sizes and not 1 <= min(sizes) <= max(sizes) <= capacity:
        raise ValueError(f"piece lengths must lie in 1..{capacity}")
    groups = max(1, sum(sizes.values()) // rows_per_group)
    rows = pieces.select(F.struct(*columns).alias("piece"), F.col("length").alias("length"))
    grouped = rows.withColumn("group", F.pmod(F.xxhash64("piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    bases = (grouped.groupBy("length", "group").agg(F.count(F.lit(1)).alias("n"))
             .select("length", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    within = Window.partitionBy("length", "group").orderBy("piece")
    numbered = (grouped.withColumn("row", F.row_number().over(within) - 1).join(bases, ["length", "group"])
                .withColumn("place", _placer(plan_sequences(sizes, capacity))("length", F.col("row") + F.col("base"))))
    return numbered.select("piece.*", "place.sequence_id", "place.offset")
