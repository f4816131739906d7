"""Text files in and out.

Reading: every line of the given files, tagged with the file's base name
(percent-decoded) or full path.  Paths may be files, folders or globs, given
as a list or as one comma-separated argument; names starting with '_' or '.'
are skipped and compressed files are decompressed by extension, as Spark's
file sources do.

Writing: one text line per row, in a new folder, failing if it exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.paths import decoded_file_name, split_path_list_local


def _paths(paths) -> list[str]:
    if isinstance(paths, str):
        return split_path_list_local(paths)
    return [p for p in paths if p]


def _identity(doc_id: str, name: Column, uri: Column) -> Column:
    """A file's base name or full path, decoded, as its document id."""
    if doc_id == "name":
        return decoded_file_name(name)
    if doc_id == "path":
        return decoded_file_name(uri)
    raise ValueError(f"doc_id must be 'name' or 'path', got {doc_id!r}")


def read_text_files(spark: SparkSession, paths, doc_id: str = "name",
                    recursive: bool = False) -> DataFrame:
    """``(doc_id, text)``: one row per line of each file.

    A path listed twice is read twice.  Nested folders are read only with
    ``recursive=True``.
    """
    plist = _paths(paths)
    if not plist:
        raise ValueError("no input paths")
    reader = spark.read.option("recursiveFileLookup", str(bool(recursive)).lower())
    raw = reader.text(plist)
    return raw.select(_identity(doc_id, F.col("_metadata.file_name"), F.col("_metadata.file_path")).alias("doc_id"), F.col("value").alias("text"))


def listed_documents(spark: SparkSession, paths, doc_id: str = "name",
                     recursive: bool = False) -> DataFrame:
    """``(doc_id)`` of every input file, zero-byte files included.

    Empty files give no line rows (file scans skip them) but are part of
    the input, so a document count must come from the listing.  Spark's file
    index, which holds all names anyway, is made a table without leaving the
    JVM; the names are decoded in tasks.
    """
    reader = spark.read.option("recursiveFileLookup", str(bool(recursive)).lower())
    jvm, files = spark._jvm, reader.text(_paths(paths))._jdf.inputFiles()
    listed = spark._jsparkSession.createDataset(jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(files), jvm.org.apache.spark.sql.Encoders.STRING())
    uri = F.col("value")
    return DataFrame(listed.toDF(), spark).select(_identity(doc_id, F.substring_index(uri, "/", -1), uri).alias("doc_id"))


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail if something lies at ``path``, so that a run notices it before its work and not after."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(target):
        raise FileExistsError(f"{path} already exists")


def write_lines(lines: DataFrame, path: str, order_by=None) -> None:
    """Write the ``line`` column as text files in a new folder ``path``.

    With ``order_by``, the output is range-partitioned and sorted, so the
    part files read in sequence give the lines in that order.
    """
    out = lines.select("line")
    if order_by is not None:
        keys = order_by if isinstance(order_by, list) else [order_by]
        out = lines.orderBy(*keys).select("line")
    out.write.mode("errorifexists").text(path)
