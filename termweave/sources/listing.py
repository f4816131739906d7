"""A file corpus given as a listing table and a table of the lines read.

``files(file_id, path, ...)`` lists input files; ``lines(file_id,
byte_offset, line, ...)`` holds one row per line read, repeats included.  A
file whose base name starts with '_' or '.' is hidden and not read.  A
document is identified by the file's base name (files of the same name in
different folders form one document) or, on request, by its full path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.paths import base_name, is_hidden

BOM = "\ufeff"


def _id_expr(doc_id: str):
    if doc_id == "name":
        return base_name("path")
    if doc_id == "path":
        return F.col("path")
    raise ValueError(f"doc_id must be 'name' or 'path', got {doc_id!r}")


def readable_files(files: DataFrame, doc_id: str = "name") -> DataFrame:
    """``(file_id, path, doc_id)`` of listed files that are read."""
    return (files.select("file_id", "path")
            .where(F.col("file_id").isNotNull() & F.col("path").isNotNull())
            .where(~is_hidden(base_name("path")))
            .select("file_id", "path", _id_expr(doc_id).alias("doc_id")))


def strip_bom(line, offset):
    """Drop a U+FEFF that opens a file (the line at byte offset 0)."""
    line = F.col(line) if isinstance(line, str) else line
    offset = F.col(offset) if isinstance(offset, str) else offset
    return F.when((offset == 0) & line.startswith(BOM), line.substr(F.lit(2), F.lit(2147483647))).otherwise(line)


def corpus_lines(files: DataFrame, lines: DataFrame, doc_id: str = "name",
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, file_id, byte_offset, text, *extra)`` for lines of readable files.

    Lines of unlisted files are dropped; repeated rows stay repeated.  The
    join is on ``file_id``: the line side is large and may hold one hot file,
    so no side is forced to broadcast and adaptive execution splits a skewed
    partition or broadcasts a listing that turns out small.
    """
    readable = readable_files(files, doc_id).select("file_id", "doc_id")
    text = strip_bom(F.col("line"), F.col("byte_offset")).alias("text")
    return (lines.select("file_id", "byte_offset", "line", *extra)
            .join(readable, "file_id")
            .select("doc_id", "file_id", "byte_offset", text, *extra))


def corpus_size(files: DataFrame, doc_id: str = "name") -> DataFrame:
    """``(n_docs)``: distinct documents among readable listed files, empty ones included."""
    return readable_files(files, doc_id).agg(F.count_distinct("doc_id").alias("n_docs"))


def file_inventory(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``(file_id, doc_id, readable, n_rows, n_null)`` for every listed file.

    Line rows are counted per file before the join, so a hot file is
    combined map-side.
    """
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("line").isNull()).alias("n_null"))
    listed = files.select("file_id", base_name("path").alias("doc_id"),
                          (~is_hidden(base_name("path"))).alias("readable"))
    return (listed.join(per_file, "file_id", "left")
            .select("file_id", "doc_id", "readable",
                    F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows"),
                    F.coalesce("n_null", F.lit(0).cast("bigint")).alias("n_null")))


def name_collisions(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``(doc_id, n_files, paths, n_rows)`` for names shared by 2+ readable files."""
    per_file = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    readable = readable_files(files).join(per_file, "file_id", "left")
    return (readable.groupBy("doc_id")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.sort_array(F.collect_list("path")).alias("paths"),
                 F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("n_rows"))
            .where(F.col("n_files") >= 2))
