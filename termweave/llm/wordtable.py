"""Encoding through a table of distinct words, and decoding through one of pieces.

Documents are split into words in blocks of bounded size.  A block sends
each of its distinct words on once, with the word's number in the block.  The
words are dealt into shares by their checksum, so a word of many blocks meets
in one task, where it is encoded once.  Its ids return to the blocks under
those numbers and are put in the places where the word stood.  The texts
themselves only travel as word numbers, and words in compressed rows of many.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.storage import text_of
from termweave.llm.tokens import WordEncoder

#: Characters in a block, or one longer text.
BLOCK_CHARACTERS = 16_000_000
#: Distinct words in a row that travels.
ROW_WORDS = 2_000


def _blocks(batches: Iterator[pa.RecordBatch], tokenizer_json: str,
            characters: int) -> Iterator[tuple[int, list, list[bytes], list[np.ndarray]]]:
    """``(block, document ids, distinct words, each document's words by number)`` per block."""
    split = WordEncoder.shared(tokenizer_json).split
    block, ids, places, held, number = TaskContext.get().partitionId() << 24, [], [], 0, defaultdict(count().__next__)
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = split(text.as_py())
            ids.append(doc_id)
            places.append(np.fromiter(map(number.__getitem__, found), dtype="<u4", count=len(found)))
            held += len(text.as_py())
            if held >= characters:
                yield block, ids, list(number), places
                block, ids, places, held, number = block + 1, [], [], 0, defaultdict(count().__next__)
    if ids:
        yield block, ids, list(number), places


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers below 2**32, compressed byte plane by byte plane."""
    return zlib.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 6)


def _unpacked(planes: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zlib.decompress(planes.as_py()), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _distinct_words(tokenizer_json: str, characters: int, shares: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, distinct, _ in _blocks(batches, tokenizer_json, characters):
            share = np.fromiter(map(zlib.crc32, distinct), dtype=np.uint32, count=len(distinct)) % shares
            order = np.argsort(share, kind="stable")
            rows = []
            for of_share in np.split(order, np.flatnonzero(np.diff(share[order])) + 1):
                for at in range(0, len(of_share), ROW_WORDS):
                    part = of_share[at:at + ROW_WORDS]
                    rows.append((int(share[part[0]]), block, _packed(np.diff(part, prepend=0)),
                                 zlib.compress(b" ".join([distinct[i] for i in part.tolist()]), 6)))
            types = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)],
                                             names=["share", "block", "steps", "words"])
    return run


def _word_places(tokenizer_json: str, characters: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, distinct, texts in _blocks(batches, tokenizer_json, characters):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([block] * len(ids)), pa.array([len(distinct)] * len(ids)),
                 pa.array(map(_packed, texts), pa.binary())], names=["doc_id", "block", "n_words", "places"])
    return run


def _encode_words(tokenizer_json: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = WordEncoder.shared(tokenizer_json), {}
        for batch in batches:
            sizes, ids = [], []
            for row in batch.column("words"):
                words = zlib.decompress(row.as_py()).split(b" ")
                new = [w for w in words if w not in known]
                known.update(zip(new, encoder.encode_words([w.decode("utf-8") for w in new])))
                found = [known[w] for w in words]
                sizes.append(_packed(np.fromiter(map(len, found), np.int64, len(found)) // encoder.dtype.itemsize))
                ids.append(_packed(np.frombuffer(b"".join(found), encoder.dtype)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("steps"), pa.array(sizes, pa.binary()), pa.array(ids, pa.binary())],
                names=["block", "steps", "sizes", "ids"])
    return run


def _text(ids: np.ndarray, pieces: list[str]) -> str:
    """Each id's piece, with blanks between."""
    return " ".join(map(pieces.__getitem__, ids.tolist()))


def _join_places(pieces: Broadcast | None) -> Callable:
    fields = [("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())]
    schema = pa.schema(fields if pieces else fields[:2])
    none = [np.zeros(0, dtype=np.int64)]

    def run(docs: pa.Table, words: pa.Table) -> pa.Table:
        number = np.concatenate(none + [np.cumsum(_unpacked(steps), dtype=np.int64) for steps in words.column("steps")])
        if docs.num_rows and docs.column("n_words")[0].as_py() != len(number):
            raise RuntimeError("the documents changed between two reads; store them first")
        table = np.concatenate([np.zeros(0, dtype="<u4"), *map(_unpacked, words.column("ids"))])
        found = np.concatenate(none + [_unpacked(sizes).astype(np.int64) for sizes in words.column("sizes")])
        size, start = np.empty_like(found), np.empty_like(found)
        size[number], start[number] = found, np.cumsum(found) - found
        parts = []
        for part in docs.select(["doc_id", "places"]).to_batches(max_chunksize=500):
            out, texts = [], []
            for places in map(_unpacked, part.column(1)):
                each = size[places]
                ids = table[np.repeat(start[places] - np.cumsum(each) + each, each) + np.arange(each.sum())]
                out.append(ids.tobytes())
                if pieces:
                    texts.append(_text(ids, pieces.value))
            columns = [part.column(0), pa.array(out, pa.binary()), pa.array(texts, pa.string())]
            parts.append(pa.RecordBatch.from_arrays(columns[:len(schema)], schema=schema))
        return pa.Table.from_batches(parts, schema)
    return run


def encode(docs: DataFrame, tokenizer_json: str, block_characters: int = BLOCK_CHARACTERS,
           decode: bool = False) -> DataFrame:
    """``(doc_id, ids)``: every whole text of ``docs`` (``doc_id``, ``text``) as token ids.

    ``ids`` are little-endian unsigned 32-bit integers, without special tokens
    added.  A null or empty text has none.  ``docs`` is read twice and must
    come in the same partitions and order each time, as a stored table does.
    A task holds the distinct words of one share; there are as many shares as
    ``spark.sql.shuffle.partitions``.

    With ``decode`` a column ``decoded`` follows, the text that ``decoded``
    makes of the ids; made here, the ids need no second way to Python.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of("text").alias("text"))
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = texts.mapInArrow(_distinct_words(tokenizer_json, block_characters, shares),
                             "share int, block long, steps binary, words binary")
    encoded = (words.repartitionById(shares, F.col("share"))
               .mapInArrow(_encode_words(tokenizer_json), "block long, steps binary, sizes binary, ids binary"))
    places = texts.mapInArrow(_word_places(tokenizer_json, block_characters), "doc_id long, block long, n_words long, places binary")
    return (places.groupBy("block").cogroup(encoded.groupBy("block"))
            .applyInArrow(_join_places(_pieces(docs.sparkSession, tokenizer_json) if decode else None),
                          "doc_id long, ids binary" + ", decoded string" * decode))


def _pieces(spark: SparkSession, tokenizer_json: str) -> Broadcast:
    """The piece of every id, a table as large as the vocabulary."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    if tokenizer.decoder is not None:
        raise ValueError("this tokenizer has a decoder of its own")
    size = max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1
    return spark.sparkContext.broadcast([tokenizer.id_to_token(i) for i in range(size)])


def decoded(spark: SparkSession, tokenizer_json: str) -> Column:
    """The text of the column ``ids``: each id joined to its piece, special tokens kept, blanks between.

    This is how tokenizers without a decoder of their own write ids out; one
    that has a decoder is refused.
    """
    pieces = _pieces(spark, tokenizer_json)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(lambda found: _text(np.frombuffer(found, "<u4"), pieces.value))

    return decode(F.col("ids"))
