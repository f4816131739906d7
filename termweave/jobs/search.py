"""Search jobs: free-text queries against the documents and the file corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.text import TOKEN_PATTERN
from termweave.jobs.documents import DOC_CTE, N_DOCS_SQL
from termweave.jobs.files import FILE_CTE, N_FILES_SQL, file_tfidf, read_corpus_files, tokenize_file_lines
from termweave.operators import phrases
from termweave.operators import search as S
from termweave.operators.searchindex import index_blocks, search_blocks
from termweave.operators.spelling import suggest_words
from termweave.operators.weights import document_frequency, idf, n_docs_column
from termweave.plans import corpus as plans
from termweave.session import cut_lineage, fresh_dir
from termweave.sources.tables import read_table


def _queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_queries").select("query_id", "text", "lang")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


# DuckDB: distinct terms per query.
_QUERY_CTE = ("qlines AS (SELECT query_id, lang, unnest(regexp_split_to_array(text, '\\r\\n|\\r|\\n')) AS line "
              "FROM search_queries), qterms AS (SELECT DISTINCT query_id, lang, "
              f"unnest(regexp_extract_all(line, '{TOKEN_PATTERN}')) AS term FROM qlines)")
QUERY_TERMS_SQL = f"WITH {_QUERY_CTE} SELECT query_id, term FROM qterms"
_SCORES_SQL = ("freq AS (SELECT term, count(*) AS df FROM counts GROUP BY term), scores AS (SELECT term, doc_id, "
               "(1 + log10(tf)) * log10(CAST({n} AS DOUBLE) / df) AS tfidf FROM counts JOIN freq USING (term))")


def _ranked_sql(cte: str, n: str) -> str:
    return (f"WITH {cte}, {_QUERY_CTE}, {_SCORES_SQL.format(n=n)}, "
            "sums AS (SELECT query_id, doc_id, sum(tfidf) AS score FROM qterms JOIN scores USING (term) "
            "GROUP BY ALL HAVING sum(tfidf) > 0), ranked AS (SELECT query_id, CAST(row_number() OVER "
            "(PARTITION BY query_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score FROM sums) "
            "SELECT * FROM ranked WHERE rank <= 10")


SEARCH_TOP_DOCUMENTS_SQL = _ranked_sql(DOC_CTE, N_DOCS_SQL)
SEARCH_FILE_CORPUS_SQL = _ranked_sql(FILE_CTE, N_FILES_SQL)
SEARCH_BOOLEAN_AND_SQL = (
    f"WITH {DOC_CTE}, {_QUERY_CTE}, nq AS (SELECT query_id, count(*) AS n FROM qterms GROUP BY query_id) "
    "SELECT query_id, doc_id, any_value(n) AS n_terms FROM qterms JOIN counts USING (term) JOIN nq USING (query_id) "
    "GROUP BY query_id, doc_id HAVING count(*) = any_value(n)")
QUERY_TERM_STATISTICS_SQL = (
    f"WITH {DOC_CTE}, {_QUERY_CTE}, freq AS (SELECT term, count(*) AS df FROM counts GROUP BY term), "
    "q AS (SELECT term, count(*) AS n_queries FROM qterms GROUP BY term) "
    "SELECT term, n_queries, coalesce(df, 0) AS df, CASE WHEN df > 0 THEN "
    f"log10(CAST({N_DOCS_SQL} AS DOUBLE) / df) END AS idf FROM q LEFT JOIN freq USING (term)")
LANGUAGE_TERM_PROFILES_SQL = (
    f"WITH {_QUERY_CTE}, t AS (SELECT * FROM qterms WHERE lang IS NOT NULL), "
    "ql AS (SELECT lang, count(DISTINCT query_id) AS q FROM t GROUP BY lang), "
    "nt AS (SELECT term, count(*) AS n_all FROM t GROUP BY term), "
    "cells AS (SELECT lang, term, count(*) AS n_queries FROM t GROUP BY ALL HAVING count(*) >= 5), "
    "s AS (SELECT lang, term, (n_queries / q) / (n_all / CAST((SELECT count(DISTINCT query_id) FROM t) AS DOUBLE)) "
    "AS lift, n_queries FROM cells JOIN ql USING (lang) JOIN nt USING (term)), "
    "r AS (SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY lift DESC, term) AS INTEGER) AS rank, "
    "term, lift, n_queries FROM s) SELECT * FROM r WHERE rank <= 10")

# DuckDB: the tokens of each query and of each piece of a file's lines, as lists in reading order.
_TOKEN_LIST = "flatten(list_transform(regexp_split_to_array({}, '\\r\\n|\\r|\\n'), lambda x: regexp_extract_all(x, '{}')))"
SEARCH_PHRASES_SQL = (
    f"WITH {FILE_CTE}, q AS (SELECT query_id, {_TOKEN_LIST.format('text', TOKEN_PATTERN)} AS phrase FROM search_queries), "
    f"l AS (SELECT doc_id, regexp_extract_all(line, '{TOKEN_PATTERN}') AS terms FROM lines), "
    "places AS (SELECT doc_id, terms, unnest(terms) AS term, generate_subscripts(terms, 1) AS pos FROM l) "
    "SELECT query_id, doc_id, count(*) AS n_hits FROM q JOIN places ON term = q.phrase[1] "
    "AND list_slice(terms, pos, pos + len(phrase) - 1) = phrase WHERE len(phrase) > 1 GROUP BY ALL")
# Over a view ``hits`` with the rows of the search.
SEARCH_RESULT_SNIPPETS_SQL = (
    f"WITH {FILE_CTE}, {_QUERY_CTE}, {_SCORES_SQL.format(n=N_FILES_SQL)}, "
    f"held AS (SELECT DISTINCT doc_id, file_id, byte_offset, text, unnest({_TOKEN_LIST.format('text', TOKEN_PATTERN)}) AS term "
    "FROM flines), scored AS (SELECT query_id, rank, doc_id, file_id, byte_offset, text, sum(tfidf) AS line_score FROM hits "
    "JOIN qterms USING (query_id) JOIN held USING (doc_id, term) JOIN scores USING (doc_id, term) GROUP BY ALL), "
    "best AS (SELECT query_id, rank, max(line_score) AS best FROM scored GROUP BY ALL), "
    "ranked AS (SELECT scored.*, row_number() OVER (PARTITION BY query_id, rank ORDER BY file_id, byte_offset, text) AS nth "
    "FROM scored JOIN best USING (query_id, rank) WHERE line_score > best - 1e-9) "
    "SELECT query_id, rank, doc_id, file_id, byte_offset, text, line_score FROM ranked WHERE nth = 1")

SEARCH_INDEX_BLOCKS_SQL = (
    f"WITH {DOC_CTE}, freq AS (SELECT term, count(*) AS df FROM counts GROUP BY term), "
    "numbered AS (SELECT *, (row_number() OVER (PARTITION BY term ORDER BY doc_id) - 1) // 128 AS block FROM counts) "
    "SELECT term, block, min(doc_id) AS first_id, max(doc_id) AS last_id, count(*) AS n_docs, "
    f"(1 + log10(max(tf))) * log10(CAST({N_DOCS_SQL} AS DOUBLE) / any_value(df)) AS max_tfidf, "
    "list(struct_pack(doc_id := doc_id, wf := 1 + log10(tf)) ORDER BY doc_id) AS postings "
    "FROM numbered JOIN freq USING (term) GROUP BY term, block")


def search_top_documents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each query's ``k`` best documents by summed TF-IDF of its terms."""
    scores = plans.tfidf(_documents(spark, data_dir))
    return S.rank_documents(_queries(spark, data_dir), scores, k)


def search_boolean_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents holding every term of each query."""
    counts = plans.doc_word_count(_documents(spark, data_dir))
    return S.match_all_terms(_queries(spark, data_dir), counts)


def search_file_corpus(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each query's ``k`` best files (base-name documents) by summed TF-IDF."""
    return S.rank_documents(_queries(spark, data_dir), file_tfidf(spark, data_dir), k)


def query_term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each typed term is searched and how common it is in the documents."""
    docs = _documents(spark, data_dir)
    freq = document_frequency(plans.doc_word_count(docs))
    return S.query_term_statistics(_queries(spark, data_dir), freq, n_docs_column(docs))


def language_term_profiles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Terms over-represented in each interface language's queries."""
    return S.group_term_lift(_queries(spark, data_dir), "lang", 5, k)


def search_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that hold a query of two or more terms word for word, and how often."""
    return phrases.phrase_hits(_queries(spark, data_dir), read_corpus_files(spark, data_dir))


def search_result_snippets(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The line to show under each of a query's ``k`` best files."""
    scores = file_tfidf(spark, data_dir, intermediate=True)
    hits = S.rank_documents(_queries(spark, data_dir), scores, k)
    return phrases.best_lines(hits, _queries(spark, data_dir), scores, read_corpus_files(spark, data_dir))


def search_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For words typed in searches that no file holds, the most similar word that does occur."""
    is_word = F.col("term").rlike(r"^[\p{L}\p{Nd}_]")
    corpus = tokenize_file_lines(spark, data_dir).where(is_word).groupBy("term").agg(F.count(F.lit(1)).alias("cf"))
    asked = S.query_terms(_queries(spark, data_dir)).where(is_word).groupBy(F.col("term").alias("word")).agg(
        F.count(F.lit(1)).alias("n_queries"))
    return suggest_words(asked.select("word"), cut_lineage(corpus)).join(asked, "word").select("word", "suggestion", "edits", "n_queries")


def _stored_index(spark: SparkSession, data_dir: str, path: str | None) -> DataFrame:
    """The block index of the documents, written as a table."""
    docs = _documents(spark, data_dir)
    weights = cut_lineage(plans.term_frequency(docs))
    path = path or fresh_dir(spark, "search-index")
    index_blocks(weights, idf(document_frequency(weights, "wf"), n_docs_column(docs))).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def search_index_blocks(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """A stored search index: posting lists in blocks of 128, each with its range of documents and highest score."""
    return _stored_index(spark, data_dir, path).drop("idf")


def search_stored_index(spark: SparkSession, data_dir: str, k: int = 10, path: str | None = None) -> DataFrame:
    """Each query's ``k`` best documents, read from the stored index without the blocks that cannot matter."""
    return search_blocks(_queries(spark, data_dir), _stored_index(spark, data_dir, path), k)
