"""Stored intermediate tables, and files that tasks write and read themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.session import file_system, fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Later steps then read the table instead of computing it again, also
    after executors were lost.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str) -> F.col:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def open_for_reading(location: str):
    """A file for random access; local files are memory-mapped, so reads copy nothing."""
    import pyarrow as pa
    from pyarrow import fs

    system, path = file_system(location)
    return pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path)
