"""Jobs over a file corpus held as a listing table and a table of lines.

``corpus_files(file_id, path, ...)`` lists the input files and
``corpus_lines(file_id, byte_offset, line, ...)`` holds every line read.
Documents are base names of readable files unless stated otherwise.  Jobs
that produce text output write it to a new folder under the shared folder
and return the rows they wrote or computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.scores import can_render
from termweave.functions.text import TOKEN_PATTERN
from termweave.jobs.documents import tokens_cte
from termweave.operators.labels import latest_labels
from termweave.operators.ordering import number_in_order
from termweave.operators.tokenize import tokenize
from termweave.operators.vocabulary import top_per_group
from termweave.operators.weights import (
    check_n_docs,
    document_frequency,
    idf,
    log_weights,
    n_docs_column,
    score,
    term_counts,
)
from termweave.session import cut_lineage, fresh_dir, spread
from termweave.sources import listing
from termweave.sources.scorefiles import render_scores, write_scores
from termweave.sources.tables import read_table

# Document count used by ``tfidf_files_given_n`` when the caller gives none.
DEFAULT_GIVEN_N = 4


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "corpus_files"), read_table(spark, data_dir, "corpus_lines")


def _corpus(spark: SparkSession, data_dir: str, doc_id: str = "name") -> DataFrame:
    files, lines = _tables(spark, data_dir)
    return listing.corpus_lines(files, spread(lines.select("file_id", "byte_offset", "line")), doc_id)


def _counts(spark: SparkSession, data_dir: str, doc_id: str = "name") -> DataFrame:
    return term_counts(tokenize(_corpus(spark, data_dir, doc_id)))


def file_tfidf(spark: SparkSession, data_dir: str, doc_id: str = "name", n_docs=None,
               intermediate: bool = False) -> DataFrame:
    """``(term, doc_id, tfidf)`` of the file corpus, N from the listing unless given.

    With ``intermediate`` the weight matrix is written as a Parquet table
    under the shared folder and scoring reads it back.
    """
    files, _ = _tables(spark, data_dir)
    if n_docs is not None:
        n = n_docs_column(None, check_n_docs(n_docs))
    else:
        n = listing.corpus_size(files, doc_id).scalar()
    weights = log_weights(_counts(spark, data_dir, doc_id))
    if intermediate:
        path = fresh_dir(spark, "weights")
        weights.write.mode("errorifexists").parquet(path)
        weights = spark.read.parquet(path)
    return score(weights, idf(document_frequency(weights, "wf"), n))


# DuckDB statements over views named after the tables.
READABLE_SQL = ("readable AS (SELECT file_id, path, regexp_extract(path, '[^/]*$') AS name FROM corpus_files "
                 "WHERE NOT (regexp_extract(path, '[^/]*$') LIKE '\\_%' ESCAPE '\\' "
                 "OR regexp_extract(path, '[^/]*$') LIKE '.%'))")
FILE_LINES_SQL = ("flines AS (SELECT r.name AS doc_id, l.file_id, l.byte_offset, CASE WHEN l.byte_offset = 0 AND "
              "starts_with(l.line, chr(65279)) THEN substr(l.line, 2) ELSE l.line END AS text "
              "FROM corpus_lines l JOIN readable r USING (file_id))")
FILE_CTE = f"{READABLE_SQL}, {FILE_LINES_SQL}, " + tokens_cte(src="flines")
N_FILES_SQL = "(SELECT count(DISTINCT name) FROM readable)"

READ_CORPUS_FILES_SQL = f"WITH {READABLE_SQL}, {FILE_LINES_SQL} SELECT doc_id, file_id, byte_offset, text FROM flines"
CORPUS_SIZE_FILES_SQL = f"WITH {READABLE_SQL} SELECT {N_FILES_SQL} AS n_docs"
CORPUS_FILE_INVENTORY_SQL = (
    "SELECT f.file_id, regexp_extract(f.path, '[^/]*$') AS doc_id, "
    "NOT (regexp_extract(f.path, '[^/]*$') LIKE '\\_%' ESCAPE '\\' OR regexp_extract(f.path, '[^/]*$') LIKE '.%') "
    "AS readable, count(l.file_id) AS n_rows, count(l.file_id) FILTER (WHERE l.line IS NULL) AS n_null "
    "FROM corpus_files f LEFT JOIN corpus_lines l USING (file_id) GROUP BY f.file_id, f.path")
NAME_COLLISION_REPORT_SQL = (
    f"WITH {READABLE_SQL}, per AS (SELECT file_id, count(*) AS n FROM corpus_lines GROUP BY file_id) "
    "SELECT name AS doc_id, count(*) AS n_files, list(path ORDER BY path) AS paths, "
    "CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows FROM readable LEFT JOIN per USING (file_id) "
    "GROUP BY name HAVING count(*) >= 2")
TOKENIZE_FILE_LINES_SQL = (
    f"WITH {READABLE_SQL}, {FILE_LINES_SQL}, "
    "fl AS (SELECT doc_id, file_id, byte_offset, unnest(regexp_split_to_array(text, '\\r\\n|\\r|\\n')) AS line "
    f"FROM flines) SELECT doc_id, file_id, byte_offset, unnest(regexp_extract_all(line, '{TOKEN_PATTERN}')) "
    "AS term FROM fl")
DOC_WORD_COUNT_FILES_SQL = f"WITH {FILE_CTE} SELECT term, doc_id, tf FROM counts"
TERM_FREQUENCY_FILES_SQL = f"WITH {FILE_CTE} SELECT term, doc_id, 1 + log10(tf) AS wf FROM counts"
TFIDF_FILES_SQL = (
    f"WITH {FILE_CTE}, freq AS (SELECT term, count(*) AS df FROM counts GROUP BY term) "
    f"SELECT term, doc_id, (1 + log10(tf)) * log10(CAST({N_FILES_SQL} AS DOUBLE) / df) AS tfidf "
    "FROM counts JOIN freq USING (term)")
TFIDF_FILES_GIVEN_N_SQL = (
    f"WITH {FILE_CTE}, freq AS (SELECT term, count(*) AS df FROM counts GROUP BY term) "
    f"SELECT term, doc_id, (1 + log10(tf)) * log10(CAST({DEFAULT_GIVEN_N} AS DOUBLE) / df) AS tfidf "
    "FROM counts JOIN freq USING (term)")
PATH_LINES_SQL = FILE_LINES_SQL.replace("r.name AS doc_id", "r.path AS doc_id")
TFIDF_FILES_BY_PATH_SQL = (
    f"WITH {READABLE_SQL}, {PATH_LINES_SQL}, " + tokens_cte(src="flines") +
    ", freq AS (SELECT term, count(*) AS df FROM counts GROUP BY term) "
    "SELECT term, doc_id, (1 + log10(tf)) * log10(CAST((SELECT count(DISTINCT path) FROM readable) AS DOUBLE) "
    "/ df) AS tfidf FROM counts JOIN freq USING (term)")
WRITE_COUNT_FILES_SQL = (
    f"WITH {FILE_CTE} SELECT term || '#####' || doc_id || chr(9) || CAST(tf AS VARCHAR) AS line FROM counts "
    "WHERE NOT (starts_with(doc_id, '#') OR contains(doc_id, '#####') OR contains(doc_id, chr(13)) "
    "OR contains(doc_id, chr(10)))")
ORDERED_COUNT_LINES_SQL = (
    f"WITH {FILE_CTE} SELECT row_number() OVER (ORDER BY term || '#####' || doc_id) - 1 AS pos, "
    "term || '#####' || doc_id || chr(9) || CAST(tf AS VARCHAR) AS line FROM counts "
    "WHERE NOT (starts_with(doc_id, '#') OR contains(doc_id, '#####') OR contains(doc_id, chr(13)) "
    "OR contains(doc_id, chr(10)))")
ORDERED_SCORE_LINES_SQL = (
    f"SELECT row_number() OVER (ORDER BY term, doc_id) - 1 AS pos, term, doc_id, tfidf FROM ({TFIDF_FILES_SQL}) "
    "WHERE NOT (starts_with(doc_id, '#') OR contains(doc_id, '#####') OR contains(doc_id, chr(13)) OR contains(doc_id, chr(10)))")
TOPIC_KEYWORDS_SQL = (
    f"WITH {READABLE_SQL}, {FILE_LINES_SQL.replace('r.name AS doc_id', 'l.file_id AS doc_id')}, "
    + tokens_cte(src="flines") +
    ", freq AS (SELECT term, count(*) AS df FROM counts GROUP BY term), "
    "scores AS (SELECT term, doc_id AS file_id, (1 + log10(tf)) * log10(CAST((SELECT count(DISTINCT file_id) "
    "FROM readable) AS DOUBLE) / df) AS tfidf FROM counts JOIN freq USING (term)), "
    "label AS (SELECT file_id, topic FROM (SELECT *, row_number() OVER (PARTITION BY file_id "
    "ORDER BY labeled_at DESC, topic) AS rn FROM file_topics) WHERE rn = 1), "
    "with_lines AS (SELECT DISTINCT l.file_id FROM corpus_lines l JOIN readable USING (file_id)), "
    "sizes AS (SELECT topic, count(*) AS n FROM label JOIN with_lines USING (file_id) GROUP BY topic), "
    "means AS (SELECT topic, term, sum(tfidf) / any_value(n) AS mean_tfidf FROM scores JOIN label USING (file_id) "
    "JOIN sizes USING (topic) GROUP BY topic, term), ranked AS (SELECT topic, CAST(row_number() OVER "
    "(PARTITION BY topic ORDER BY mean_tfidf DESC, term) AS INTEGER) AS rank, term, mean_tfidf FROM means) "
    "SELECT * FROM ranked WHERE rank <= 20")


# ---------------------------------------------------------------------------
# Jobs


def read_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of readable listed files, tagged with document id and source line."""
    files, lines = _tables(spark, data_dir)
    return listing.corpus_lines(files, lines)


def corpus_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed file with its id, whether it is read, and its line counts."""
    return listing.file_inventory(*_tables(spark, data_dir))


def name_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document ids shared by several readable files."""
    return listing.name_collisions(*_tables(spark, data_dir))


def corpus_size_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document count of the file corpus, empty files included."""
    files, _ = _tables(spark, data_dir)
    return listing.corpus_size(files)


def tokenize_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences of the file corpus with their document, file and line offset."""
    tokens = tokenize(_corpus(spark, data_dir), keep=("file_id", "byte_offset"))
    return tokens.select("doc_id", "file_id", "byte_offset", "term")


def doc_word_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts per document, also written as ordered text lines.

    The count matrix is checkpointed once, then written as text (pairs the
    format cannot carry go to a side table) and returned.
    """
    counts = cut_lineage(_counts(spark, data_dir))
    write_scores(counts, fresh_dir(spark, "doc_word_count"), "tf",
                 rejects_path=fresh_dir(spark, "doc_word_count-rejected"))
    return counts


def term_frequency_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scaled weights per document, also written as ordered text lines."""
    weights = cut_lineage(log_weights(_counts(spark, data_dir)))
    write_scores(weights, fresh_dir(spark, "term_frequency"), "wf",
                 rejects_path=fresh_dir(spark, "term_frequency-rejected"))
    return weights


def tfidf_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF per document with N from the listing, written as text lines.

    The weight matrix is written as an intermediate table and scoring
    reads it back.
    """
    scores = cut_lineage(file_tfidf(spark, data_dir, intermediate=True))
    write_scores(scores, fresh_dir(spark, "tfidf"), "tfidf", order="term",
                 rejects_path=fresh_dir(spark, "tfidf-rejected"))
    return scores


def tfidf_files_given_n(spark: SparkSession, data_dir: str, n_docs: int = DEFAULT_GIVEN_N) -> DataFrame:
    """TF-IDF per document with the caller's N, checked before reading."""
    check_n_docs(n_docs)
    scores = cut_lineage(file_tfidf(spark, data_dir, n_docs=n_docs, intermediate=True))
    write_scores(scores, fresh_dir(spark, "tfidf"), "tfidf", order="term",
                 rejects_path=fresh_dir(spark, "tfidf-rejected"))
    return scores


def tfidf_files_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF where each full path, not the base name, is a document."""
    return file_tfidf(spark, data_dir, doc_id="path")


def write_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines of the term counts; pairs the format cannot carry go to a side table."""
    counts = cut_lineage(_counts(spark, data_dir))
    write_scores(counts, fresh_dir(spark, "count_lines"), "tf",
                 rejects_path=fresh_dir(spark, "count_lines-rejected"))
    lines, _ = render_scores(counts, "tf")
    return lines.select("line")


def ordered_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines numbered in byte order of ``term#####doc``."""
    lines, _ = render_scores(_counts(spark, data_dir), "tf")
    return number_in_order(lines, F.col("key")).select("pos", "line")


def ordered_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text output of the TF-IDF run, line by line: by term, and within a term by document."""
    scores = tfidf_files(spark, data_dir).where(can_render("doc_id"))
    return number_in_order(scores, F.struct("term", "doc_id")).select("pos", "term", "doc_id", "tfidf")


def topic_keywords(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` terms with the highest mean TF-IDF over each topic's files."""
    files, lines = _tables(spark, data_dir)
    lines = spread(lines.select("file_id", "byte_offset", "line"))
    corpus = listing.corpus_lines(files, lines).drop("doc_id").withColumnRenamed("file_id", "doc_id")
    counts = term_counts(tokenize(corpus))
    n = listing.readable_files(files).agg(F.count_distinct("file_id")).scalar()
    weights = log_weights(counts)
    scores = score(weights, idf(document_frequency(weights, "wf"), n))
    labels = latest_labels(read_table(spark, data_dir, "file_topics"))
    with_lines = corpus.select("doc_id").distinct()
    sizes = (labels.join(with_lines.withColumnRenamed("doc_id", "file_id"), "file_id")
             .groupBy("topic").agg(F.count(F.lit(1)).alias("n_files")))
    means = (scores.withColumnRenamed("doc_id", "file_id").join(labels, "file_id")
             .groupBy("topic", "term").agg(F.sum("tfidf").alias("total"))
             .join(sizes, "topic")
             .select("topic", "term", (F.col("total") / F.col("n_files")).alias("mean_tfidf")))
    return top_per_group(means, "topic", [F.desc("mean_tfidf"), F.asc("term")], k,
                         ["topic", "rank", "term", "mean_tfidf"])

