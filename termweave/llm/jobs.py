"""Training-data jobs over a folder of Parquet tables, each ``job(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm import (batchsearch, exactdedup, fingerprints, language, ngrams, packing, pii, quality, simhash,
                           tokenfiles, wordtable)
from termweave.llm.tokens import read_tokenizer, tokenizer_path
from termweave.session import fresh_dir
from termweave.sources.tables import read_table

SURROGATE_KEY = "corpus-surrogates"
QUALITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 2048


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _fold(folds: int) -> Column:
    """The fold of a document, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents written as Arrow token files and read back: first token, length and checksum of each."""
    folder = fresh_dir(spark, "token-files")
    tokenfiles.write_token_files(_documents(spark, data_dir), folder, read_tokenizer(tokenizer_path()), end_id=2,
                                 sequence_length=SEQUENCE_TOKENS)
    read = tokenfiles.read_token_files(spark, folder)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data and secrets replaced by surrogates."""
    return pii.replace_personal_data(_documents(spark, data_dir), SURROGATE_KEY)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest document it is linked to over at most four differing bits."""
    groups = simhash.near_duplicate_groups(_documents(spark, data_dir), radius=4, words=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each text, and how many have it."""
    return exactdedup.mark_exact_duplicates(_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside a held-out fifth."""
    docs = _documents(spark, data_dir)
    model = quality.train_quality_model(docs.where(_fold(5) != 0), read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), quality.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the labels outside a held-out quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.train_language_model(docs.where(_fold(4) != 2))
    found = language.predicted_language(spark, model)
    return (docs.select("doc_id", (_fold(4) == 2).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited form, with their likeness."""
    return fingerprints.fingerprint_edits(_documents(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences, with its tokens' checksum."""
    return pack_table(_documents(spark, data_dir)).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def pack_table(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` (``doc_id``, ``text``) with their token ids, sequence and offset."""
    pieces = packing.cut_documents(docs, read_tokenizer(tokenizer_path()), end_id=0, capacity=SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded through the distinct-word table and decoded again, as digests."""
    encoded = wordtable.encode(_documents(spark, data_dir), read_tokenizer(tokenizer_path()), decode=True)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item, to find passages that leaked into the corpus."""
    return batchsearch.rank_for_queries(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learnt from those outside a held-out fifth."""
    docs = _documents(spark, data_dir)
    model = ngrams.train_text_model(docs.where(_fold(5) != 1))
    return ngrams.score_texts(docs.withColumn("held_out", _fold(5) == 1), model)
