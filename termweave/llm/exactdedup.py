"""Exact duplicates found with a two-pass Bloom filter.

The first pass counts how many rows fall on each cell of a bit field, two
cells per text, and keeps the cells that were hit more than once.  In the
second pass a row whose two cells are both kept may be repeated; all others
certainly are not and pass straight through.  Only the possibly repeated
rows are shuffled and compared by SHA-256.

The field has at least 16 bits per text, however many there are.  Tasks write
it in parts, one for each range of cells, and Spark hands the parts to every
executor as files.  These are mapped, not loaded, so neither the driver nor a
worker holds the whole field in memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweave.llm.storage import stored, text_of
from termweave.session import file_system, fresh_dir, qualified

#: Bits in one part of the field: a file of 16 MB.
PART_BITS = 1 << 27


@cache
def _part(name: str) -> np.ndarray:
    return np.memmap(SparkFiles.get(name), dtype="<u8", mode="r")


def _part_writer(folder: str, words: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def write(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        field = np.zeros(words, dtype="<u8")
        field[rows["word"].to_numpy() % words] = rows["bits"].to_numpy().view(np.uint64)
        name = f"repeated-{key[0]}-{uuid.uuid4().hex}"
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        with system.open_output_stream(f"{path}/{name}") as out:
            out.write(field.tobytes())
        return pd.DataFrame({"part": [key[0]], "name": [name]})
    return write


def repeated_filter(hashes: DataFrame, part_bits: int = PART_BITS) -> Callable[[Column], Column]:
    """A test, for a column of 64-bit hashes, that is true for every hash occurring twice in ``hashes``.

    ``hashes`` has one column ``h``.  The test is also true for some two in a
    hundred of the others.  ``part_bits`` is a power of two.
    """
    spark = hashes.sparkSession
    bits = 1 << max(10, (hashes.count() * 16).bit_length())
    part_bits = min(part_bits, bits)
    folder = qualified(spark, fresh_dir(spark, "repeated-hashes"))
    cell = F.explode(F.array(F.pmod("h", F.lit(bits)), F.pmod(F.xxhash64("h"), F.lit(bits)))).alias("cell")
    words = (hashes.select(cell).groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .select(F.shiftright("cell", 6).alias("word"), F.expr("shiftleft(1L, CAST(cell % 64 AS INT))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")))
    part = F.floor(F.col("word") / (part_bits // 64)).alias("part")
    written = words.groupBy(part).applyInPandas(_part_writer(folder, part_bits // 64), "part long, name string").collect()
    for row in written:
        spark.sparkContext.addFile(f"{folder}/{row.name}")
    names = {row.part: row.name for row in written}

    @F.pandas_udf("boolean")
    def hit(first: pd.Series, second: pd.Series) -> pd.Series:
        found = np.ones(len(first), dtype=bool)
        for cells in (first.to_numpy(), second.to_numpy()):
            parts, bit = np.divmod(cells, part_bits)
            kept = np.zeros(len(cells), dtype=bool)
            for at in np.unique(parts):
                if at in names:
                    here = parts == at
                    kept[here] = _part(names[at])[bit[here] >> 6] >> (bit[here] & 63).astype(np.uint64) & np.uint64(1) == 1
            found &= kept
        return pd.Series(found)

    return lambda h: hit(F.pmod(h, F.lit(bits)), F.pmod(F.xxhash64(h), F.lit(bits)))


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``, one row per row of ``docs`` (``doc_id``, ``text``).

    Texts are equal when identical; a null text counts as empty.  Of equal
    texts the row with the largest ``doc_id`` stays.  Rows repeated with both
    id and text are one document and are marked alike; a null id loses to any
    other.
    """
    text = text_of("text")
    digests = stored(docs.select(F.col("doc_id").alias("doc_id"), F.sha2(text, 256).alias("text_sha256"),
                                 F.xxhash64(text).alias("h")), "text-digests")
    rows = digests.withColumn("again", repeated_filter(digests.select("h"))(F.col("h"))).drop("h")
    again = rows.where("again")
    groups = again.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # At most 10,000 groups hold a ten-thousandth of all rows; their results go to the rows, not the rows to one task.
    groups = stored(groups, "equal-texts")
    large = groups.where(F.col("group_size") > max(1_000, digests.count() // 10_000))
    others = again.join(F.broadcast(large.select("text_sha256")), "text_sha256", "left_anti").join(groups, "text_sha256")
    compared = again.join(F.broadcast(large), "text_sha256").union(others)
    alone = rows.where("NOT again").withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    return compared.unionByName(alone).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, the one with the largest ``doc_id``; all columns are kept.

    Rows that the filter clears are not shuffled.  Of possibly repeated rows,
    each task passes on at most one per text.  Between rows with one id and
    text, the other columns decide, so the result is always the same.
    """
    text = text_of("text")
    again = repeated_filter(docs.select(F.xxhash64(text).alias("h")))(F.xxhash64(text))
    rows = docs.select(F.struct(*docs.columns).alias("row"), again.alias("again"), F.sha2(text, 256).alias("sha"))
    best = Window.partitionBy("sha").orderBy(F.desc("row.doc_id"), F.xxhash64("row"))
    compared = rows.where("again").withColumn("nth", F.row_number().over(best)).where("nth = 1")
    return rows.where("NOT again").select("row.*").union(compared.select("row.*"))
