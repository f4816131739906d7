"""Jobs over a table of documents ``(doc_id, text, lang, source, ...)``.

Each job takes a session and the folder holding the tables, reads what it
needs and returns a lazy DataFrame.  Next to each job sits the same result
written as DuckDB SQL over views named after the tables; the test suite runs
both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.functions.text import TOKEN_PATTERN
from termweave.operators import vocabulary
from termweave.operators.index import inverted_index, ranked_postings
from termweave.operators.tokenize import tokenize
from termweave.operators.weights import corpus_size, document_frequency, n_docs_column
from termweave.plans import corpus as plans
from termweave.session import spread
from termweave.sources.tables import read_table

# Document count used by ``tfidf_given_n`` when the caller gives none.
DEFAULT_GIVEN_N = 4


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")


# DuckDB building blocks: lines, tokens and the count matrix of a table with
# columns (id, text).  ``src`` is the source relation, ``id`` its id column and
# ``extra`` further grouping columns carried along (with a trailing comma).
def tokens_cte(src: str = "documents", id: str = "doc_id", extra: str = "") -> str:
    """SQL CTEs ``lines``, ``tokens`` and ``counts`` over ``src``."""
    return (
        f"lines AS (SELECT {id} AS doc_id, {extra} unnest(regexp_split_to_array(text, '\\r\\n|\\r|\\n')) "
        f"AS line FROM {src} WHERE {id} IS NOT NULL),\n"
        f"tokens AS (SELECT doc_id, {extra} unnest(regexp_extract_all(line, '{TOKEN_PATTERN}')) AS term FROM lines),\n"
        f"counts AS (SELECT {extra} term, doc_id, count(*) AS tf FROM tokens GROUP BY ALL)")


DOC_CTE = tokens_cte()
N_DOCS_SQL = "(SELECT count(DISTINCT doc_id) FROM documents WHERE doc_id IS NOT NULL)"

TOKENIZE_SQL = f"WITH {DOC_CTE} SELECT doc_id, term FROM tokens"
DOC_WORD_COUNT_SQL = f"WITH {DOC_CTE} SELECT term, doc_id, tf FROM counts"
TERM_FREQUENCY_SQL = f"WITH {DOC_CTE} SELECT term, doc_id, 1 + log10(tf) AS wf FROM counts"
DOCUMENT_FREQUENCY_SQL = f"WITH {DOC_CTE} SELECT term, count(*) AS df FROM counts GROUP BY term"
CORPUS_SIZE_SQL = f"SELECT {N_DOCS_SQL} AS n_docs"
IDF_SQL = (f"WITH {DOC_CTE}, freq AS (SELECT term, count(*) AS df FROM counts GROUP BY term) "
           f"SELECT term, df, log10(CAST({N_DOCS_SQL} AS DOUBLE) / df) AS idf FROM freq")
TFIDF_SQL = (f"WITH {DOC_CTE}, freq AS (SELECT term, count(*) AS df FROM counts GROUP BY term) "
             f"SELECT term, doc_id, (1 + log10(tf)) * log10(CAST({N_DOCS_SQL} AS DOUBLE) / df) AS tfidf "
             f"FROM counts JOIN freq USING (term)")
TFIDF_GIVEN_N_SQL = (f"WITH {DOC_CTE}, freq AS (SELECT term, count(*) AS df FROM counts GROUP BY term) "
                     f"SELECT term, doc_id, (1 + log10(tf)) * log10(CAST({DEFAULT_GIVEN_N} AS DOUBLE) / df) AS tfidf "
                     f"FROM counts JOIN freq USING (term)")
INVERTED_INDEX_SQL = (f"WITH {DOC_CTE} SELECT term, list(struct_pack(doc_id := doc_id, wf := 1 + log10(tf)) "
                      f"ORDER BY doc_id) AS postings FROM counts GROUP BY term")
COLLECTION_VOCABULARY_SQL = (f"WITH {DOC_CTE} SELECT term, CAST(sum(tf) AS BIGINT) AS cf, count(*) AS df "
                             f"FROM counts GROUP BY term")
DOCUMENT_LENGTHS_SQL = (
    f"WITH {DOC_CTE}, per AS (SELECT doc_id, CAST(sum(tf) AS BIGINT) AS n_tokens, count(*) AS n_terms, "
    f"max(tf) AS max_tf FROM counts GROUP BY doc_id), ids AS (SELECT DISTINCT doc_id FROM documents "
    f"WHERE doc_id IS NOT NULL) SELECT ids.doc_id, coalesce(n_tokens, 0) AS n_tokens, "
    f"coalesce(n_terms, 0) AS n_terms, coalesce(max_tf, 0) AS max_tf FROM ids LEFT JOIN per USING (doc_id)")
CONTROL_TOTALS_SQL = (
    f"WITH {DOC_CTE}, freq AS (SELECT term, count(*) AS df FROM counts GROUP BY term), "
    f"docs AS (SELECT doc_id, bool_or(regexp_matches(text, '[^\\x00-\\x7F]')) AS na, "
    f"bool_or(regexp_matches(text, '[\\r\\n]')) AS nl FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id) "
    f"SELECT (SELECT count(*) FROM docs) AS n_docs, "
    f"(SELECT count(*) FROM docs WHERE na) AS n_non_ascii, "
    f"(SELECT count(*) FROM docs WHERE nl) AS n_with_newline, "
    f"(SELECT CAST(coalesce(sum(tf), 0) AS BIGINT) FROM counts) AS n_tokens, "
    f"(SELECT count(*) FROM counts) AS n_pairs, (SELECT count(*) FROM freq) AS n_terms, "
    f"(SELECT max(tf) FROM counts) AS max_tf, (SELECT max(df) FROM freq) AS max_df")
TOP_TERMS_PER_DOCUMENT_SQL = (
    f"WITH {DOC_CTE}, freq AS (SELECT term, count(*) AS df FROM counts GROUP BY term), "
    f"scores AS (SELECT term, doc_id, (1 + log10(tf)) * log10(CAST({N_DOCS_SQL} AS DOUBLE) / df) AS tfidf "
    f"FROM counts JOIN freq USING (term)), ranked AS (SELECT doc_id, CAST(row_number() OVER "
    f"(PARTITION BY doc_id ORDER BY tfidf DESC, term) AS INTEGER) AS rank, term, tfidf FROM scores) "
    f"SELECT * FROM ranked WHERE rank <= 10")
TOP_TERMS_BY_DF_SQL = (
    f"WITH {DOC_CTE}, freq AS (SELECT term, count(*) AS df FROM counts GROUP BY term), "
    f"ranked AS (SELECT CAST(row_number() OVER (ORDER BY df DESC, term) AS INTEGER) AS rank, term, df, "
    f"log10(CAST({N_DOCS_SQL} AS DOUBLE) / df) AS idf FROM freq) SELECT * FROM ranked WHERE rank <= 100")
FREQUENT_TERMS_SQL = (
    f"WITH {DOC_CTE}, freq AS (SELECT term, count(*) AS df FROM counts GROUP BY term), "
    f"n AS (SELECT CAST({N_DOCS_SQL} AS DOUBLE) AS n) SELECT term, df, df / n AS share, log10(n / df) AS idf "
    f"FROM freq, n WHERE 2 * df >= n")
HAPAX_TERMS_SQL = (f"WITH {DOC_CTE} SELECT term, min(doc_id) AS doc_id FROM counts GROUP BY term "
                   f"HAVING sum(tf) = 1")
DOCUMENT_VECTOR_NORMS_SQL = (
    f"WITH {DOC_CTE}, freq AS (SELECT term, count(*) AS df FROM counts GROUP BY term), "
    f"scores AS (SELECT term, doc_id, (1 + log10(tf)) * log10(CAST({N_DOCS_SQL} AS DOUBLE) / df) AS tfidf "
    f"FROM counts JOIN freq USING (term)) SELECT doc_id, sqrt(sum(tfidf * tfidf)) AS norm, count(*) AS n_terms "
    f"FROM scores GROUP BY doc_id")
CASE_VARIANT_TERMS_SQL = (
    f"WITH {DOC_CTE}, v AS (SELECT term, sum(tf) AS cf FROM counts GROUP BY term) "
    "SELECT lower(term) AS folded, count(*) AS n_variants, list(term ORDER BY term) AS variants, "
    "CAST(sum(cf) AS BIGINT) AS cf FROM v GROUP BY lower(term) HAVING count(*) >= 2")
RANKED_POSTINGS_SQL = (
    f"WITH {DOC_CTE}, freq AS (SELECT term, count(*) AS df FROM counts GROUP BY term), "
    f"scores AS (SELECT term, doc_id, (1 + log10(tf)) * log10(CAST({N_DOCS_SQL} AS DOUBLE) / df) AS tfidf "
    f"FROM counts JOIN freq USING (term)), ranked AS (SELECT term, CAST(row_number() OVER "
    f"(PARTITION BY term ORDER BY tfidf DESC, doc_id) AS INTEGER) AS rank, doc_id, tfidf FROM scores) "
    f"SELECT * FROM ranked WHERE rank <= 10")


def _grouped_tfidf_sql(group: str) -> str:
    cte = tokens_cte(extra=f"{group},")
    return (f"WITH {cte}, freq AS (SELECT {group}, term, count(*) AS df FROM counts GROUP BY ALL), "
            f"n AS (SELECT {group}, count(DISTINCT doc_id) AS n FROM documents WHERE doc_id IS NOT NULL "
            f"GROUP BY ALL) SELECT c.{group}, c.term, c.doc_id, "
            f"(1 + log10(c.tf)) * log10(CAST(n.n AS DOUBLE) / f.df) AS tfidf FROM counts c "
            f"JOIN freq f ON c.{group} IS NOT DISTINCT FROM f.{group} AND c.term = f.term "
            f"JOIN n ON c.{group} IS NOT DISTINCT FROM n.{group}")


TFIDF_PER_LANGUAGE_SQL = _grouped_tfidf_sql("lang")
TFIDF_PER_SOURCE_SQL = _grouped_tfidf_sql("source")

_CONV_CTE = tokens_cte(src="conversations", id="conv_id")
TFIDF_CONVERSATIONS_SQL = (
    f"WITH {_CONV_CTE}, freq AS (SELECT term, count(*) AS df FROM counts GROUP BY term) "
    f"SELECT term, doc_id AS conv_id, (1 + log10(tf)) * log10(CAST((SELECT count(DISTINCT conv_id) "
    f"FROM conversations) AS DOUBLE) / df) AS tfidf FROM counts JOIN freq USING (term)")


# ---------------------------------------------------------------------------
# Jobs


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence of the documents table."""
    return tokenize(spread(_documents(spark, data_dir).select("doc_id", "text")))


def doc_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each term per document."""
    return plans.doc_word_count(_documents(spark, data_dir))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scaled term frequency per term and document."""
    return plans.term_frequency(_documents(spark, data_dir))


def document_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents containing each term."""
    return document_frequency(plans.doc_word_count(_documents(spark, data_dir)))


def corpus_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document count N, one row."""
    return corpus_size(_documents(spark, data_dir))


def idf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and inverse document frequency per term."""
    return plans.term_statistics(_documents(spark, data_dir))


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of every occurring pair, N derived from the table."""
    return plans.tfidf(_documents(spark, data_dir))


def tfidf_given_n(spark: SparkSession, data_dir: str, n_docs: int = DEFAULT_GIVEN_N) -> DataFrame:
    """TF-IDF with a caller-supplied document count; N <= 0 is rejected."""
    return plans.tfidf(_documents(spark, data_dir), n_docs=n_docs)


def inverted_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each term's posting list of (doc_id, wf), sorted by doc_id."""
    return inverted_index(plans.term_frequency(_documents(spark, data_dir)))


def collection_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every term with its total occurrences and document frequency."""
    return vocabulary.collection_vocabulary(plans.doc_word_count(_documents(spark, data_dir)))


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, distinct terms and largest term count per document."""
    docs = _documents(spark, data_dir)
    return vocabulary.document_lengths(plans.doc_word_count(docs), docs)


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of corpus-wide totals for end-to-end checks."""
    docs = _documents(spark, data_dir)
    return vocabulary.control_totals(docs, plans.doc_word_count(docs))


def top_terms_per_document(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-scoring terms of each document."""
    scores = plans.tfidf(_documents(spark, data_dir))
    return vocabulary.top_per_group(scores, "doc_id", [F.desc("tfidf"), F.asc("term")], k,
                                    ["doc_id", "rank", "term", "tfidf"])


def top_terms_by_df(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` terms found in the most documents."""
    stats = plans.term_statistics(_documents(spark, data_dir))
    top = stats.orderBy(F.desc("df"), F.asc("term")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("df"), F.asc("term"))).cast("int")
    return top.select(rank.alias("rank"), "term", "df", "idf")


def frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms in at least half of all documents, as stop-term candidates."""
    docs = _documents(spark, data_dir)
    n = n_docs_column(docs).cast("double")
    freq = document_frequency(plans.doc_word_count(docs))
    return (freq.where(F.col("df") * 2 >= n)
            .select("term", "df", (F.col("df") / n).alias("share"),
                    F.log10(n / F.col("df")).alias("idf")))


def hapax_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms occurring exactly once in the corpus, with their document."""
    return vocabulary.hapax_terms(plans.doc_word_count(_documents(spark, data_dir)))


def document_vector_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean length of each document's TF-IDF vector."""
    return vocabulary.vector_norms(plans.tfidf(_documents(spark, data_dir)))


def case_variant_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of distinct terms that differ only in letter case."""
    vocab = vocabulary.collection_vocabulary(plans.doc_word_count(_documents(spark, data_dir)))
    return vocabulary.case_variants(vocab)


def tfidf_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF within each language's sub-corpus."""
    return plans.tfidf(_documents(spark, data_dir), by=("lang",))


def tfidf_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF within each source collection."""
    return plans.tfidf(_documents(spark, data_dir), by=("source",))


def tfidf_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF where all turns of a conversation form one document."""
    conv = read_table(spark, data_dir, "conversations").select("conv_id", "text")
    return plans.tfidf(conv, id_col="conv_id")


def ranked_postings_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each term, its ``k`` best-scoring documents."""
    return ranked_postings(plans.tfidf(_documents(spark, data_dir)), k)
