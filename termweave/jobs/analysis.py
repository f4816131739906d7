"""Approximate statistics and document similarity over the documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.text import TOKEN_PATTERN
from termweave.jobs.documents import DOC_CTE, N_DOCS_SQL
from termweave.jobs.files import FILE_CTE, read_corpus_files
from termweave.operators import similarity as SIM
from termweave.operators import sketches as SK
from termweave.operators.collocations import collocations, neighbouring_words
from termweave.operators.tokenize import tokenize
from termweave.operators.vocabulary import document_lengths
from termweave.operators.weights import corpus_size
from termweave.plans import corpus as plans
from termweave.session import fresh_dir, spread
from termweave.sources import listing
from termweave.sources.tables import read_table
from termweave.streaming.terms import utc_day


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


_VECTORS_SQL = (
    f"{DOC_CTE}, freq AS (SELECT term, count(*) AS df FROM counts GROUP BY term), "
    f"scores AS (SELECT term, doc_id, (1 + log10(tf)) * log10(CAST({N_DOCS_SQL} AS DOUBLE) / df) AS tfidf "
    "FROM counts JOIN freq USING (term) WHERE df < (SELECT count(DISTINCT doc_id) FROM documents)), "
    "norms AS (SELECT doc_id, sqrt(sum(tfidf * tfidf)) AS norm FROM scores GROUP BY doc_id HAVING "
    "sqrt(sum(tfidf * tfidf)) > 0), vec AS (SELECT doc_id, term, tfidf / norm AS w FROM scores "
    "JOIN norms USING (doc_id) WHERE tfidf > 0)")
SIMILAR_DOCUMENT_PAIRS_SQL = (
    f"WITH {_VECTORS_SQL} SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, sum(a.w * b.w) AS cosine "
    "FROM vec a JOIN vec b ON a.term = b.term AND a.doc_id < b.doc_id GROUP BY ALL HAVING sum(a.w * b.w) >= 0.5")
SIMILAR_DOCUMENTS_TOP_K_SQL = (
    f"WITH {_VECTORS_SQL}, pairs AS (SELECT a.doc_id AS doc_id, b.doc_id AS other_id, sum(a.w * b.w) AS cosine "
    "FROM vec a JOIN vec b ON a.term = b.term AND a.doc_id <> b.doc_id GROUP BY ALL HAVING sum(a.w * b.w) > 0), "
    "r AS (SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY cosine DESC, other_id) AS INTEGER) "
    "AS rank, other_id, cosine FROM pairs) SELECT * FROM r WHERE rank <= 5")
APPROX_DOCUMENT_LENGTH_QUANTILES_EXACT_SQL = (
    f"WITH {DOC_CTE}, per AS (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY doc_id), "
    "ids AS (SELECT DISTINCT doc_id FROM documents WHERE doc_id IS NOT NULL) "
    "SELECT coalesce(n, 0) AS n_tokens FROM ids LEFT JOIN per USING (doc_id)")

_IS_WORD = "regexp_matches({}, '^[\\p{{L}}\\p{{Nd}}_]')"
CORPUS_COLLOCATIONS_SQL = (
    f"WITH {FILE_CTE}, l AS (SELECT doc_id, regexp_extract_all(line, '{TOKEN_PATTERN}') AS t FROM lines), "
    "p AS (SELECT doc_id, unnest(t[:-2]) AS first, unnest(t[2:]) AS second FROM l WHERE len(t) > 1), "
    f"n AS (SELECT first, second, count(*) AS n, count(DISTINCT doc_id) AS n_docs FROM p WHERE {_IS_WORD.format('first')} "
    f"AND {_IS_WORD.format('second')} GROUP BY ALL), c AS (SELECT *, sum(n) OVER (PARTITION BY first)::DOUBLE AS r, "
    "sum(n) OVER (PARTITION BY second)::DOUBLE AS c, sum(n) OVER ()::DOUBLE AS a FROM n), "
    "s AS (SELECT *, 2 * (n * ln(n * a / (r * c)) + CASE WHEN r > n THEN (r - n) * ln((r - n) * a / (r * (a - c))) ELSE 0 END "
    "+ CASE WHEN c > n THEN (c - n) * ln((c - n) * a / ((a - r) * c)) ELSE 0 END + CASE WHEN a - r - c + n > 0 THEN (a - r - c + n) "
    "* ln((a - r - c + n) * a / ((a - r) * (a - c))) ELSE 0 END) AS score FROM c) "
    "SELECT first, second, n, n_docs, score FROM s WHERE n > r * c / a AND n_docs >= 2 AND score >= 10.83")


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vocabulary size in one pass."""
    return SK.distinct_terms_estimate(tokenize(spread(_documents(spark, data_dir))))


def approx_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-min estimates of every term's document frequency."""
    return SK.document_frequency_sketch(spread(_documents(spark, data_dir)))


def approx_heavy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms making up at least a thousandth of all occurrences, with estimated counts."""
    return SK.heavy_terms(tokenize(spread(_documents(spark, data_dir))), share=0.001)


def approx_document_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of document length in tokens."""
    docs = _documents(spark, data_dir)
    return SK.length_quantiles(document_lengths(plans.doc_word_count(docs), docs))


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of words that stand side by side in the files clearly more often than chance would have it."""
    return collocations(neighbouring_words(read_corpus_files(spark, data_dir)))


def rolling_vocabulary_estimates(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Estimated terms and documents in use per day and week, from one stored summary a day."""
    files, lines = read_table(spark, data_dir, "corpus_files"), read_table(spark, data_dir, "corpus_lines")
    corpus = listing.corpus_lines(files, lines, extra=("event_at",)).withColumn("day", utc_day(F.col("event_at")))
    path = path or fresh_dir(spark, "daily-summaries")
    SK.daily_summaries(tokenize(corpus, keep=("day",))).write.mode("errorifexists").parquet(path)
    return SK.rolling_estimates(spark.read.parquet(path))


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return SIM.unit_vectors(plans.tfidf(_documents(spark, data_dir)))


def _weights(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """``(doc_id, term, w)``, the log weights of the documents, and the number of documents.

    Texts are dealt out by document before they are split, so their many terms are not sent to be counted.
    """
    docs = _documents(spark, data_dir).where("doc_id IS NOT NULL")
    weights = plans.term_frequency(docs.repartition("doc_id")).select("doc_id", "term", F.col("wf").alias("w"))
    return weights, corpus_size(docs).first()[0]


def similar_document_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Every pair of documents with TF-IDF cosine at least ``threshold``."""
    weights, n_docs = _weights(spark, data_dir)
    return SIM.similar_pairs(weights, threshold, n_docs)


def similar_document_groups(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Connected groups of documents linked by cosine at least ``threshold``."""
    return SIM.connected_groups(similar_document_pairs(spark, data_dir, threshold))


def similar_documents_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each document's ``k`` most similar other documents by TF-IDF cosine."""
    return similar_documents_top_k_blocks(spark, data_dir, 2000, k)


def similar_documents_top_k_blocks(spark: SparkSession, data_dir: str, block_docs: int = 1000, k: int = 5) -> DataFrame:
    """The rows of ``similar_documents_top_k``, compared in blocks of about ``block_docs`` documents to fit the executors' memory."""
    weights, n_docs = _weights(spark, data_dir)
    return SIM.top_k_neighbours(weights, k, block_docs, n_docs)


def approx_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-neighbour documents found by random-hyperplane hashing, with exact cosines."""
    return SIM.simhash_neighbours(_vectors(spark, data_dir))
