"""Token ids as Arrow files of equal-length sequences.

Each file is in Arrow's random-access file format.  A row is one sequence of
``sequence_length`` ids with a mask that is false on padding, both
fixed-size lists, so sequence ``i`` lies at a computed place and is read
from a memory map without copying.  Documents follow each other in ascending
id order, within a file and from file to file; a document may run over
several sequences, and only the end of a file is padded.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.llm.storage import open_for_reading, text_of
from termweave.llm.tokens import WordEncoder
from termweave.session import file_system, qualified

BATCH_SEQUENCES = 256
#: Bytes of ids that a task returns at a time.
READ_AT_ONCE = 1 << 23
_INDEX = "doc_id long, file_no int, file string, place long, file_start long, n_tokens long"
_OUT = "doc_id long, start long, n_tokens long, ids binary"


class _SequenceFile:
    """Appends ids to one Arrow file, a batch of full sequences at a time."""

    def __init__(self, location: str, dtype: np.dtype, length: int):
        self.length, self.dtype, self.written, self.waiting, self.held = length, dtype, 0, [], 0
        item = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("input_ids", pa.list_(item, length)), ("mask", pa.list_(pa.bool_(), length))])
        system, path = file_system(location)
        self.sink = system.open_output_stream(path)
        self.writer = pa.ipc.new_file(self.sink, self.schema)

    def append(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= self.length * BATCH_SEQUENCES:
            self._flush(last=False)

    def _flush(self, last: bool) -> None:
        ids = np.concatenate([*self.waiting, np.zeros(0, self.dtype)])
        step = self.length * BATCH_SEQUENCES
        for at in range(0, len(ids) if last else len(ids) - step + 1, step):
            part = ids[at:at + step]
            padded = np.zeros(-(-len(part) // self.length) * self.length, self.dtype)
            padded[:len(part)] = part
            mask = pa.array(np.arange(len(padded)) < len(part))
            self.writer.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(padded), self.length),
                pa.FixedSizeListArray.from_arrays(mask, self.length)], schema=self.schema))
        self.waiting = [] if last else [ids[len(ids) // step * step:]]
        self.held = sum(map(len, self.waiting))

    def close(self) -> None:
        self._flush(last=True)
        self.writer.close()
        self.sink.close()


def _writer(tokenizer_json: str, folder: str, end_id: int, length: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(tokenizer_json)
        number = TaskContext.get().partitionId()
        location = f"{folder}/part-{number:06d}-{uuid.uuid4().hex}.arrow"
        out, place, start = None, 0, 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                out = out or _SequenceFile(location, encoder.dtype, length)
                ids = np.append(encoder.encode(text.as_py()), encoder.dtype.type(end_id))
                out.append(ids)
                rows.append((doc_id, number, location, place, start, len(ids)))
                place, start = place + 1, start + len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, _index_types())],
                names=["doc_id", "file_no", "file", "place", "file_start", "n_tokens"])
        if out:
            out.close()
    return write


def _index_types() -> list[pa.DataType]:
    return [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()]


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int,
                      sequence_length: int = 2048) -> DataFrame:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``) into token files under ``folder``.

    ``folder`` must not exist yet.  Every document's ids are followed by
    ``end_id``.  Returns the stored index, one row per document:
    its file, its place and first token there, and its length.  A null text
    counts as empty; documents with a null id come first; rows repeated with
    one id stay apart, in an order set by their text.  An attempt of a task
    that is lost leaves a file that no index row names.
    """
    spark = docs.sparkSession
    folder = qualified(spark, folder)
    system, path = file_system(folder)
    system.create_dir(path, recursive=True)
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of("text").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")))
    index = ordered.mapInArrow(_writer(tokenizer_json, folder, end_id, sequence_length), _INDEX)
    index.write.parquet(f"{folder}/index")
    return spark.read.schema(_INDEX).parquet(f"{folder}/index")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of documents whose index rows come sorted by file and place, a few megabytes at a time."""
    name, source, reader, held, ids = None, None, None, -1, None
    for batch in batches:
        out, size = [], 0
        for row in batch.to_pylist():
            if row["file"] != name:
                if source:
                    source.close()
                name, source, held = row["file"], open_for_reading(row["file"]), -1
                reader = pa.ipc.open_file(source)
                step = reader.schema.field("input_ids").type.list_size * BATCH_SEQUENCES
            parts, at, end = [], row["file_start"], row["file_start"] + row["n_tokens"]
            while at < end:
                if at // step != held:
                    held = at // step
                    ids = reader.get_batch(held).column("input_ids").flatten().to_numpy(zero_copy_only=True)
                parts.append(ids[at - held * step:end - held * step])
                at += len(parts[-1])
            out.append((row["doc_id"], row["base"] + row["file_start"], row["n_tokens"], np.concatenate(parts).astype("<u4").tobytes()))
            size += len(out[-1][3])
            if size > READ_AT_ONCE:
                yield _documents(out)
                out, size = [], 0
        yield _documents(out)


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)],
                                      names=["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document, read back from the files.

    ``start`` counts the ids of all documents before it, over all files;
    ``ids`` are little-endian unsigned 32-bit integers.
    """
    index = spark.read.schema(_INDEX).parquet(f"{folder}/index")
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = (index.groupBy("file_no").agg(F.sum("n_tokens").alias("total"))
             .select("file_no", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")))
    ordered = index.join(files, "file_no").repartition("file_no").sortWithinPartitions("file_no", "place")
    return ordered.mapInArrow(_read, _OUT)
