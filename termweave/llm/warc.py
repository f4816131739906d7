"""WARC files and an audit of their copies with Merkle trees.

Records are hashed; the digests of each range of offsets are hashed in
order, and so on in ranges ``FANOUT`` times as wide, up to one root per file.  Two copies
with equal roots are equal.  Where roots differ, only the ranges below the
differing ones are compared, down to the damaged records.
"""

from __future__ import annotations

import gzip
from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.storage import stored
from termweave.session import file_system, qualified

FANOUT = 16
#: Bytes of a file covered by one lowest range.
RANGE_BYTES = 1 << 16
_INDEX = "page_id long, file string, offset long, length long"


def warc_record(url: str | None, page_id: int | None, html: str | None) -> bytes:
    """One gzip member holding a resource record; nulls count as empty."""
    body = (html or "").encode("utf-8")
    target = (url or "").replace("\r", "").replace("\n", "")
    head = (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{page_id}>\r\nWARC-Target-URI: {target}\r\n"
            f"WARC-Block-Digest: sha256:{sha256(body).hexdigest()}\r\nContent-Type: text/html\r\n"
            f"Content-Length: {len(body)}\r\n\r\n")
    return gzip.compress(head.encode("utf-8") + body + b"\r\n\r\n", 3, mtime=0)


def _write(folder: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        name, sink, offset = None, None, 0
        for batch in batches:
            rows = []
            for number, page_id, url, html in zip(*(c.to_pylist() for c in batch.columns)):
                if name != f"pages-{number:06d}.warc.gz":
                    if sink:
                        sink.close()
                    name, offset = f"pages-{number:06d}.warc.gz", 0
                    sink = system.open_output_stream(f"{root}/{name}", compression=None)
                record = warc_record(url, page_id, html)
                sink.write(record)
                rows.append((page_id, name, offset, len(record)))
                offset += len(record)
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)],
                                             names=["page_id", "file", "offset", "length"])
        if sink:
            sink.close()
    return run


def write_warc(pages: DataFrame, folder: str, rows_per_file: int = 2_000) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files; returns their stored index.

    The index has one row per record: page, file, offset and length.  Pages
    are dealt to files by a hash and lie in a fixed order, so a task that
    is run again writes the same bytes.
    """
    folder = qualified(pages.sparkSession, folder)
    system, path = file_system(folder)
    system.create_dir(path, recursive=True)
    files = max(1, pages.count() // rows_per_file)
    rows = pages.select(F.pmod(F.xxhash64("page_id", "url"), F.lit(files)).alias("number"),
                        F.col("page_id").cast("long"), "url", "html")
    ordered = rows.repartition("number").sortWithinPartitions("number", "page_id", "url", F.xxhash64("html"))
    return stored(ordered.mapInArrow(_write(folder), _INDEX), "warc-index")


def record_digests(index: DataFrame, folder: str) -> DataFrame:
    """``index`` with the SHA-256 of each record's bytes as they lie in the files under ``folder``.

    A record that a missing or shortened file no longer holds gets the digest
    of what is left of it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        name, source, size = None, None, 0
        for batch in batches:
            found = []
            for file, offset, length in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                if file != name:
                    name, info = file, system.get_file_info(f"{root}/{file}")
                    size = info.size if info.is_file else 0
                    source = system.open_input_file(f"{root}/{file}") if size else None
                left = max(0, min(length, size - offset))
                found.append(sha256(source.read_at(left, offset) if left else b"").hexdigest())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())],
                                             names=["page_id", "file", "offset", "length", "digest"])

    return index.select("page_id", "file", "offset", "length").mapInArrow(run, _INDEX + ", digest string")


def beyond_index(index: DataFrame, folders: list[str]) -> DataFrame:
    """Ranges, as rows of ``index`` without a page, for what the files of ``folders`` hold after their last record.

    A file that the index does not name is such a range from its beginning.
    """
    spark = index.sparkSession
    found = reduce(DataFrame.union, [spark.read.format("binaryFile").load(folder).select("path", "length") for folder in folders])
    sizes = found.groupBy(F.substring_index("path", "/", -1).alias("file")).agg(F.max("length").alias("size"))
    ends = index.groupBy("file").agg(F.max(F.col("offset") + F.col("length")).alias("end"))
    left = sizes.join(ends, "file", "left").withColumn("end", F.coalesce("end", F.lit(0))).where("size > end")
    starts = left.select("file", "size", F.explode(F.sequence("end", F.col("size") - 1, F.lit(RANGE_BYTES).cast("long"))).alias("offset"))
    return starts.select(F.lit(None).cast("long").alias("page_id"), "file", "offset",
                         F.least(F.lit(RANGE_BYTES), F.col("size") - F.col("offset")).cast("long").alias("length"))


def merkle_levels(digests: DataFrame, top: int) -> list[DataFrame]:
    """``(file, node, digest)`` by level, from the lowest ranges of offsets up to one root per file."""
    node = F.floor(F.col("offset") / RANGE_BYTES)
    rows = digests.select("file", node.alias("node"), F.col("offset").alias("place"), "digest")
    levels = []
    for _ in range(top + 1):
        joined = F.concat_ws(",", F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))),
                                              lambda x: F.concat_ws(":", x["place"].cast("string"), x["digest"])))
        level = stored(rows.groupBy("file", "node").agg(F.sha2(joined, 256).alias("digest")), "merkle-level")
        levels.append(level)
        rows = level.select("file", F.floor(F.col("node") / FANOUT).alias("node"), F.col("node").alias("place"), "digest")
    return levels


def audit_copies(index: DataFrame, first: str, second: str) -> DataFrame:
    """``(page_id, file, offset, length, first_digest, second_digest)`` of every record that differs.

    ``first`` and ``second`` are folders holding copies of the files that
    ``index`` describes.  Bytes after a file's last record and files that the
    index does not name are compared too, and reported without a page.  Equal
    copies give no rows.
    """
    first, second = (qualified(index.sparkSession, folder) for folder in (first, second))
    index = index.select("page_id", "file", "offset", "length")
    index = stored(index.union(beyond_index(index, [first, second])), "audited-ranges")
    last = index.agg(F.max("offset")).first()[0] or 0
    top, width = 0, RANGE_BYTES
    while width <= last:
        top, width = top + 1, width * FANOUT
    sides = [stored(record_digests(index, folder), "record-digests") for folder in (first, second)]
    trees = [merkle_levels(side, top) for side in sides]
    suspects = None
    for one, two in zip(*(reversed(tree) for tree in trees)):
        if suspects is not None:
            parent = F.floor(F.col("node") / FANOUT).alias("parent")
            below = suspects.select("file", F.col("node").alias("parent"))
            one = one.select("*", parent).join(below, ["file", "parent"], "left_semi").drop("parent")
        suspects = (one.join(two.withColumnRenamed("digest", "other"), ["file", "node"])
                    .where("digest != other").select("file", "node"))
    place = F.floor(F.col("offset") / RANGE_BYTES).alias("node")
    one, two = (side.select("*", place).join(suspects, ["file", "node"], "left_semi") for side in sides)
    return (one.withColumnRenamed("digest", "first_digest")
            .join(two.select("file", "offset", F.col("digest").alias("second_digest")), ["file", "offset"])
            .where("first_digest != second_digest")
            .select("page_id", "file", "offset", "length", "first_digest", "second_digest"))
