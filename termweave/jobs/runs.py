"""Jobs over the records of earlier runs: text output, run log and saved weights.

``score_lines(run_id, out_file, line_no, line)`` holds the text output of
earlier runs, ``index_runs`` their log and ``saved_weights`` the weight
matrices they stored.  Where a job needs a run or a document count and the
caller gives none, it picks them by a stated rule from the tables, inside
the same lazy plan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.scores import NUMBER_PATTERN, is_score_line
from termweave.functions.text import TOKEN_PATTERN, text_terms
from termweave.jobs.files import FILE_CTE, FILE_LINES_SQL, N_FILES_SQL, READABLE_SQL, read_corpus_files
from termweave.operators import runs as R
from termweave.operators.matrix import MatrixState
from termweave.operators.tokenize import tokenize
from termweave.operators.weights import (
    check_n_docs,
    document_frequency,
    idf_column,
    join_on,
    log_weight,
    log_weights,
    n_docs_column,
    term_counts,
)
from termweave.plans.corpus import term_frequency
from termweave.session import cut_lineage, fresh_dir
from termweave.sources import listing, weightstore
from termweave.sources.scorefiles import failed_score_files, parse_lines, parse_lines_quarantined
from termweave.sources.tables import read_table

log = logging.getLogger(__name__)

FILE_KEYS = ("run_id", "out_file")
LINE_KEYS = (*FILE_KEYS, "line_no")

# DuckDB statements over views named after the tables.  The line split
# takes the text before the last TAB, then the id after the last '#####'
# in it (found by reversing), and the term before that.
_PARSE_CTE = (
    "p0 AS (SELECT run_id, out_file, line_no, line, regexp_extract(line, '(?s)^(.*)\\t[^\\t]*$', 1) AS prefix, "
    "regexp_extract(line, '(?s)\\t([^\\t]*)$', 1) AS vtext, contains(line, chr(9)) AS has_tab FROM score_lines), "
    "p1 AS (SELECT *, reverse(split_part(reverse(prefix), '#####', 1)) AS doc FROM p0), "
    "p2 AS (SELECT *, CASE WHEN has_tab AND contains(prefix, '#####') "
    "THEN left(prefix, length(prefix) - length(doc) - 5) END AS term0 FROM p1), "
    "parsed AS (SELECT run_id, out_file, line_no, term0 AS term, doc AS doc_id, "
    f"CASE WHEN regexp_full_match(vtext, '{NUMBER_PATTERN}') THEN coalesce(TRY_CAST(trim(vtext, "
    "chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE), 0.0) ELSE 0.0 END AS value "
    "FROM p2 WHERE has_tab AND contains(prefix, '#####') AND length(doc) > 0 AND length(term0) > 0)")
READ_SCORE_FILES_QUARANTINE_SQL = f"WITH {_PARSE_CTE} SELECT * FROM parsed"
READ_SCORE_FILES_SQL = (
    f"WITH {_PARSE_CTE}, whole AS (SELECT * FROM (SELECT run_id, out_file, count(*) AS n FROM score_lines GROUP BY ALL) "
    "JOIN (SELECT run_id, out_file, count(*) AS n FROM parsed GROUP BY ALL) USING (run_id, out_file, n)) "
    "SELECT run_id, term, doc_id, value FROM parsed JOIN whole USING (run_id, out_file)")
LOG_WEIGHTS_FROM_COUNT_FILES_SQL = (
    f"WITH {_PARSE_CTE} SELECT run_id, term, doc_id, CASE WHEN isnan(value) OR value <= 0 THEN 0.0 "
    "ELSE 1 + log10(value) END AS wf FROM parsed WHERE run_id IN (SELECT run_id FROM index_runs "
    "WHERE program = 'doc_word_count')")
MERGE_SCORE_RUNS_SQL = (
    f"WITH {_PARSE_CTE}, j AS (SELECT p.*, r.started_at FROM parsed p JOIN index_runs r USING (run_id) "
    "WHERE r.program = 'term_frequency' AND r.status = 'succeeded'), "
    "best AS (SELECT term, doc_id, max(started_at) AS s FROM j GROUP BY ALL), "
    "brun AS (SELECT j.term, j.doc_id, max(j.run_id) AS run_id FROM j JOIN best b ON j.term = b.term "
    "AND j.doc_id = b.doc_id AND j.started_at = b.s GROUP BY ALL) "
    "SELECT j.term, j.doc_id, max(j.value) AS value, j.run_id FROM j JOIN brun USING (term, doc_id, run_id) "
    "GROUP BY j.term, j.doc_id, j.run_id")
VALIDATE_RUN_ARGUMENTS_SQL = (
    "WITH t AS (SELECT run_id, n_arg, regexp_replace(coalesce(n_arg, ''), '^\\s+|\\s+$', '', 'g') AS s "
    "FROM index_runs WHERE program = 'tfidf'), d AS (SELECT *, regexp_replace(regexp_replace(s, '^[+-]', ''), "
    "'^0+', '') AS digits FROM t), c AS (SELECT run_id, CASE WHEN s = '' THEN 'missing' "
    "WHEN NOT regexp_full_match(s, '[+-]?[0-9]+') THEN 'not_integer' "
    "WHEN starts_with(s, '-') OR digits = '' THEN 'not_positive' "
    "WHEN length(digits) > 19 OR (length(digits) = 19 AND digits > '9223372036854775807') THEN 'too_large' "
    "ELSE 'valid' END AS status, digits FROM d) "
    "SELECT run_id, CASE WHEN status = 'valid' THEN CAST(digits AS BIGINT) END AS n_docs, status FROM c")
TFIDF_FROM_SAVED_WEIGHTS_SQL = (
    "WITH pick AS (SELECT run_id, count(DISTINCT doc_id) AS n FROM saved_weights GROUP BY run_id "
    "ORDER BY count(*) DESC, run_id LIMIT 1), w AS (SELECT term, doc_id, max(wf) AS wf FROM saved_weights "
    "WHERE run_id = (SELECT run_id FROM pick) GROUP BY ALL), f AS (SELECT term, count(*) FILTER (WHERE wf > 0) "
    "AS df FROM w GROUP BY term) SELECT term, doc_id, CASE WHEN wf = 0 THEN 0.0 ELSE wf * "
    "log10(CAST((SELECT n FROM pick) AS DOUBLE) / df) END AS tfidf FROM w JOIN f USING (term)")
UPSERT_SAVED_WEIGHTS_SQL = (
    "WITH w AS (SELECT s.*, r.started_at FROM saved_weights s JOIN index_runs r USING (run_id)), "
    "latest AS (SELECT doc_id, arg_max(run_id, (started_at, run_id)) AS run_id FROM w GROUP BY doc_id) "
    "SELECT term, doc_id, max(wf) AS wf, run_id FROM w JOIN latest USING (doc_id, run_id) GROUP BY ALL")
INCREMENTAL_TFIDF_REFRESH_SQL = (
    f"WITH m AS ({UPSERT_SAVED_WEIGHTS_SQL}), f AS (SELECT term, count(*) FILTER (WHERE wf > 0) AS df "
    "FROM m GROUP BY term) SELECT term, doc_id, CASE WHEN wf = 0 THEN 0.0 ELSE wf * log10(CAST((SELECT "
    "count(DISTINCT doc_id) FROM m) AS DOUBLE) / df) END AS tfidf FROM m JOIN f USING (term)")

TFIDF_FROM_SCORE_FILES_SQL = (
    f"WITH {_PARSE_CTE}, tot AS (SELECT run_id, count(*) AS n FROM score_lines GROUP BY run_id), "
    "ok AS (SELECT run_id, count(*) AS n FROM parsed GROUP BY run_id), "
    "pick AS (SELECT r.run_id FROM index_runs r JOIN tot USING (run_id) JOIN ok USING (run_id) "
    "WHERE r.program = 'term_frequency' AND r.status = 'succeeded' AND tot.n = ok.n "
    "ORDER BY r.started_at DESC, r.run_id DESC LIMIT 1), "
    "w AS (SELECT DISTINCT term, doc_id, value AS wf FROM parsed WHERE run_id = (SELECT run_id FROM pick)), "
    "f AS (SELECT term, count(DISTINCT doc_id) AS df FROM w GROUP BY term) "
    "SELECT term, doc_id, wf, wf * log10(CAST((SELECT count(DISTINCT doc_id) FROM w) AS DOUBLE) / df) AS tfidf "
    "FROM w JOIN f USING (term)")
DIFF_SCORE_RUNS_SQL = (
    f"WITH {_PARSE_CTE}, present AS (SELECT DISTINCT run_id FROM score_lines), "
    "two AS (SELECT run_id, started_at FROM index_runs WHERE program = 'term_frequency' AND status = 'succeeded' "
    "AND run_id IN (SELECT run_id FROM present) ORDER BY started_at DESC, run_id DESC LIMIT 2), "
    "ab AS (SELECT arg_min(run_id, started_at) AS a, arg_max(run_id, started_at) AS b FROM two), "
    "d AS (SELECT DISTINCT run_id, term, doc_id, value FROM parsed), "
    "sa AS (SELECT term, doc_id, count(DISTINCT value) AS n, max(value) AS v FROM d "
    "WHERE run_id = (SELECT a FROM ab) GROUP BY ALL), "
    "sb AS (SELECT term, doc_id, count(DISTINCT value) AS n, max(value) AS v FROM d "
    "WHERE run_id = (SELECT b FROM ab) GROUP BY ALL), "
    "j AS (SELECT coalesce(sa.term, sb.term) AS term, coalesce(sa.doc_id, sb.doc_id) AS doc_id, sa.n AS na, "
    "sa.v AS va, sb.n AS nb, sb.v AS vb FROM sa FULL JOIN sb ON sa.term = sb.term AND sa.doc_id = sb.doc_id), "
    "s AS (SELECT *, CASE WHEN na IS NULL THEN 'added' WHEN nb IS NULL THEN 'removed' "
    "WHEN na > 1 OR nb > 1 THEN 'ambiguous' WHEN va = vb OR (isnan(va) AND isnan(vb)) THEN NULL "
    "WHEN isnan(va) OR isnan(vb) OR isinf(va) OR isinf(vb) OR abs(va - vb) > 1e-9 * greatest(abs(va), abs(vb)) "
    "THEN 'changed' END AS status FROM j) "
    "SELECT term, doc_id, status, CASE WHEN na = 1 THEN va END AS value_a, "
    "CASE WHEN nb = 1 THEN vb END AS value_b FROM s WHERE status IS NOT NULL")


_GLOB = ("'^(?:' || replace(replace(replace(replace(replace(regexp_replace(path, '[.+^$|()\\[\\]\\\\]', '\\\\\\0', 'g'), '?', '[^/]'), "
         "'*', '[^/]*'), '{{', '(?:'), '}}', ')'), ',', '|') || ')$'").replace("{{", "{").replace("}}", "}")
# Over a view ``run_paths`` with the rows of ``expand_input_paths``.
REPLAY_TFIDF_RUNS_SQL = (
    f"WITH {READABLE_SQL}, valid AS (SELECT run_id, n_docs FROM ({VALIDATE_RUN_ARGUMENTS_SQL}) WHERE status = 'valid'), "
    f"reads AS (SELECT p.run_id, r.file_id FROM run_paths p JOIN valid USING (run_id) JOIN readable r ON "
    f"regexp_matches(r.path, {_GLOB.replace('(path', '(p.path')}) OR regexp_matches(regexp_replace(r.path, '/[^/]*$', ''), {_GLOB.replace('(path', '(p.path')})), "
    f"{FILE_LINES_SQL}, pieces AS (SELECT doc_id, file_id, unnest(regexp_split_to_array(text, '\\r\\n|\\r|\\n')) AS line FROM flines), "
    f"tokens AS (SELECT doc_id, file_id, unnest(regexp_extract_all(line, '{TOKEN_PATTERN}')) AS term FROM pieces), "
    "counts AS (SELECT run_id, term, doc_id, count(*) AS tf FROM tokens JOIN reads USING (file_id) GROUP BY ALL), "
    "freq AS (SELECT run_id, term, count(*) AS df FROM counts GROUP BY ALL) SELECT run_id, term, doc_id, "
    "(1 + log10(tf)) * log10(CAST(n_docs AS DOUBLE) / df) AS tfidf FROM counts JOIN freq USING (run_id, term) JOIN valid USING (run_id)")
INDEX_FRESHNESS_SQL = (
    f"WITH {FILE_CTE}, held AS (SELECT DISTINCT doc_id FROM tokens), listed AS (SELECT name AS doc_id, max(modified_at) AS modified_at "
    "FROM readable JOIN corpus_files USING (file_id) WHERE name IN (SELECT doc_id FROM held) GROUP BY name), "
    f"saved AS (SELECT DISTINCT doc_id, started_at AS indexed_at FROM ({UPSERT_SAVED_WEIGHTS_SQL}) JOIN index_runs USING (run_id)) "
    "SELECT doc_id, CASE WHEN indexed_at IS NULL THEN 'new' WHEN modified_at IS NULL THEN 'removed' "
    "WHEN modified_at > indexed_at THEN 'stale' ELSE 'current' END AS status, "
    "timezone('UTC', modified_at) AS modified_at, timezone('UTC', indexed_at) AS indexed_at "
    "FROM listed FULL JOIN saved USING (doc_id)")

REINDEX_CHANGED_FILES_SQL = (
    f"WITH state AS ({INDEX_FRESHNESS_SQL}), {FILE_CTE}, saved AS ({UPSERT_SAVED_WEIGHTS_SQL}), "
    "matrix AS (SELECT term, doc_id, 1 + log10(tf) AS wf FROM counts WHERE doc_id IN (SELECT doc_id FROM state WHERE status IN ('new', 'stale')) "
    "UNION ALL SELECT term, doc_id, wf FROM saved WHERE doc_id IN (SELECT doc_id FROM state WHERE status = 'current')), "
    "freq AS (SELECT term, count(*) FILTER (WHERE wf > 0) AS df FROM matrix GROUP BY term) SELECT term, doc_id, wf, "
    f"CASE WHEN wf = 0 THEN 0.0 ELSE wf * log10(CAST({N_FILES_SQL} AS DOUBLE) / df) END AS tfidf FROM matrix JOIN freq USING (term)")


def _score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_lines").select(*LINE_KEYS, "line")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_runs")


def _one_value(df: DataFrame, col: str):
    """A single value of a one-row plan, as a scalar subquery column."""
    return df.select(col).scalar()


def read_score_files(spark: SparkSession, data_dir: str, failures_path: str | None = None) -> DataFrame:
    """``(run_id, term, doc_id, value)`` of every score file that parses in full.

    A file is the lines of one ``run_id`` and ``out_file``.  Files with a
    malformed line are left out whole; each is reported, with its first such
    line, in a table of failures and their number is logged.
    """
    lines = _score_lines(spark, data_dir)
    failures_path = failures_path or fresh_dir(spark, "score-failures")
    failed_score_files(lines).write.mode("errorifexists").parquet(failures_path)
    failed = spark.read.parquet(failures_path)
    if n := failed.count():
        log.error("%s score files hold malformed lines and were not loaded; they are listed in %s", n, failures_path)
    parsed, _ = parse_lines_quarantined(join_on(lines, failed.select(*FILE_KEYS), FILE_KEYS, "left_anti"), keep=("run_id",))
    return parsed


def read_score_files_quarantine(spark: SparkSession, data_dir: str,
                                quarantine_path: str | None = None) -> DataFrame:
    """Parsed score lines; malformed lines are written to a quarantine table instead."""
    parsed, bad = parse_lines_quarantined(_score_lines(spark, data_dir), keep=LINE_KEYS)
    bad.write.mode("errorifexists").parquet(quarantine_path or fresh_dir(spark, "score-quarantine"))
    return parsed


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed, _ = parse_lines_quarantined(_score_lines(spark, data_dir), keep=LINE_KEYS)
    return parsed


def log_weights_from_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts from earlier count runs' text output turned into ``1 + log10(tf)``."""
    runs = _runs(spark, data_dir).where(F.col("program") == "doc_word_count").select("run_id")
    tf = F.col("value")
    wf = F.when(F.isnan(tf) | (tf <= 0), F.lit(0.0)).otherwise(log_weight(tf))
    return (_parsed(spark, data_dir).join(runs, "run_id", "left_semi")
            .select("run_id", "term", "doc_id", wf.alias("wf")))


def clean_weight_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(run_id)``: the latest succeeded weight run whose text output parses in full."""
    lines = _score_lines(spark, data_dir)
    broken = lines.where(~is_score_line("line")).select("run_id").distinct()
    present = lines.select("run_id").distinct()
    runs = (_runs(spark, data_dir)
            .where((F.col("program") == "term_frequency") & (F.col("status") == "succeeded"))
            .join(present, "run_id", "left_semi").join(broken, "run_id", "left_anti"))
    return runs.orderBy(F.desc("started_at"), F.desc("run_id")).limit(1).select("run_id")


def tfidf_from_score_files(spark: SparkSession, data_dir: str, run_id: int | None = None,
                           n_docs: int | None = None) -> DataFrame:
    """Score one weight run's text output, given the run and a document count.

    Without arguments, the run is ``clean_weight_run`` and N the number of
    distinct documents in its lines.  A given N must be positive.  Repeated
    lines count once; ``df`` counts distinct documents per term.
    """
    if n_docs is not None:
        check_n_docs(n_docs)
    lines = _score_lines(spark, data_dir)
    run_lines = (lines.where(F.col("run_id") == int(run_id)) if run_id is not None
                 else lines.join(clean_weight_run(spark, data_dir), "run_id", "left_semi"))
    weights = parse_lines(run_lines).select("term", "doc_id", F.col("value").alias("wf")).distinct()
    n = (n_docs_column(None, n_docs) if n_docs is not None
         else _one_value(weights.agg(F.count_distinct("doc_id").alias("n")), "n"))
    freq = weights.groupBy("term").agg(F.count_distinct("doc_id").alias("df"))
    return (weights.join(freq, "term")
            .select("term", "doc_id", "wf", (F.col("wf") * idf_column(n, F.col("df"))).alias("tfidf")))


def merge_score_runs(spark: SparkSession, data_dir: str, program: str = "term_frequency") -> DataFrame:
    """One current table from all succeeded runs of ``program``; the latest run wins per pair."""
    runs = _runs(spark, data_dir).where((F.col("program") == program) & (F.col("status") == "succeeded"))
    return R.latest_value_per_pair(_parsed(spark, data_dir), runs)


def latest_two_runs(spark: SparkSession, data_dir: str, program: str = "term_frequency") -> DataFrame:
    """``(run_a, run_b)``: the two latest succeeded runs of ``program`` with output, older first."""
    present = _score_lines(spark, data_dir).select("run_id").distinct()
    runs = (_runs(spark, data_dir)
            .where((F.col("program") == program) & (F.col("status") == "succeeded"))
            .join(present, "run_id", "left_semi")
            .orderBy(F.desc("started_at"), F.desc("run_id")).limit(2))
    return runs.agg(F.min_by("run_id", "started_at").alias("run_a"),
                     F.max_by("run_id", "started_at").alias("run_b"))


def diff_score_runs(spark: SparkSession, data_dir: str, run_a: int | None = None,
                    run_b: int | None = None) -> DataFrame:
    """Pairs added, removed, changed or ambiguous between two runs' text output.

    Without arguments, compares the two latest succeeded weight runs.
    """
    parsed = _parsed(spark, data_dir).select("run_id", "term", "doc_id", "value").distinct()
    if run_a is None or run_b is None:
        pair = latest_two_runs(spark, data_dir)
        a_id, b_id = _one_value(pair, "run_a"), _one_value(pair, "run_b")
    else:
        a_id, b_id = F.lit(int(run_a)), F.lit(int(run_b))
    a = parsed.where(F.col("run_id") == a_id).drop("run_id")
    b = parsed.where(F.col("run_id") == b_id).drop("run_id")
    return R.diff_runs(a, b)


def validate_run_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each TF-IDF run's document-count argument is usable."""
    n_docs, status = R.document_count_argument("n_arg")
    return (_runs(spark, data_dir).where(F.col("program") == "tfidf")
            .select("run_id", n_docs.alias("n_docs"), status.alias("status")))


def expand_input_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's comma-separated input argument split into path patterns."""
    return R.expand_paths(_runs(spark, data_dir))


def save_term_weights(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store the documents' weight matrix with its document count, and read it back."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    target = path or fresh_dir(spark, "saved-weights")
    weightstore.save_weights(term_frequency(docs), target, n_docs_column(docs))
    weights, _ = weightstore.load_weights(spark, target)
    return weights


def _saved(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_weights").select("run_id", "term", "doc_id", "wf")


def largest_saved_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(run_id, n_docs)``: the saved run with the most rows and its distinct documents."""
    return (_saved(spark, data_dir).groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("doc_id").alias("n_docs"))
            .orderBy(F.desc("n"), F.asc("run_id")).limit(1).select("run_id", "n_docs"))


def score_saved_weights(weights: DataFrame, n_docs) -> DataFrame:
    """``(term, doc_id, tfidf)`` from ``(term, doc_id, wf)`` and a document count column.

    ``df`` counts documents with a positive weight; a zero weight scores 0.0.
    """
    freq = weights.groupBy("term").agg(F.count_if(F.col("wf") > 0).alias("df"))
    value = F.when(F.col("wf") == 0, F.lit(0.0)).otherwise(F.col("wf") * idf_column(n_docs, F.col("df")))
    return weights.join(freq, "term").select("term", "doc_id", value.alias("tfidf"))


def tfidf_from_saved_weights(spark: SparkSession, data_dir: str, run_id: int | None = None,
                             n_docs: int | None = None) -> DataFrame:
    """Resume scoring from one run's saved weights, without reading any text.

    Without arguments, uses ``largest_saved_run`` and its document count.
    Exact repeated rows count once; a pair with several weights keeps the
    largest.
    """
    if n_docs is not None:
        check_n_docs(n_docs)
    saved = _saved(spark, data_dir)
    if run_id is None:
        pick = largest_saved_run(spark, data_dir)
        rows = saved.join(pick.select("run_id"), "run_id", "left_semi")
        n = _one_value(pick, "n_docs") if n_docs is None else n_docs_column(None, n_docs)
    else:
        rows = saved.where(F.col("run_id") == int(run_id))
        if n_docs is None:
            raise ValueError("a document count is needed with an explicit run")
        n = n_docs_column(None, n_docs)
    weights = rows.groupBy("term", "doc_id").agg(F.max("wf").alias("wf"))
    return score_saved_weights(weights, n)


def upsert_saved_weights(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge all runs' saved weights, each document's latest run replacing its older rows.

    The merged matrix is written as a table and read back.
    """
    runs = _runs(spark, data_dir).select("run_id", "started_at")
    merged = R.current_rows_per_document(_saved(spark, data_dir), runs)
    target = path or fresh_dir(spark, "merged-weights")
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def incremental_tfidf_refresh(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Scores after the newest run's weights were merged into the matrix of all earlier runs.

    The earlier matrix is stored with its document frequencies; the newest
    run then changes both by its own rows and those that it replaces.  The
    scores are written as a table.
    """
    runs = _runs(spark, data_dir).select("run_id", "started_at")
    saved = _saved(spark, data_dir)
    newest = saved.join(runs, "run_id").agg(F.max("started_at")).scalar()
    state = MatrixState(spark, fresh_dir(spark, "weight-matrix"))
    for some in (runs.where(F.col("started_at") < newest), runs.where(F.col("started_at") == newest)):
        state = state.add_run(R.current_rows_per_document(saved.join(some.select("run_id"), "run_id", "left_semi"), some))
    target = path or fresh_dir(spark, "refreshed-scores")
    state.scores().write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def replay_tfidf_runs(spark: SparkSession, data_dir: str, unusable_path: str | None = None) -> DataFrame:
    """Every logged TF-IDF run again, from its raw arguments: its paths' files scored with its own document count.

    Runs whose document count is unusable are written to a table of their own
    with the reason.
    """
    checked = validate_run_arguments(spark, data_dir)
    checked.where("status <> 'valid'").select("run_id", "status").write.mode("errorifexists").parquet(
        unusable_path or fresh_dir(spark, "unusable-runs"))
    runs = checked.where("status = 'valid'")
    files = listing.readable_files(read_table(spark, data_dir, "corpus_files"))
    paths = expand_input_paths(spark, data_dir).join(runs.select("run_id"), "run_id", "left_semi")
    run_files = cut_lineage(paths.join(R.match_listing(paths, files), "path").select("run_id", "file_id"))
    lines = read_corpus_files(spark, data_dir).join(run_files.select("file_id").distinct(), "file_id", "left_semi")
    counts = tokenize(lines, keep=("file_id",)).groupBy("file_id", "doc_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    return R.replay_scores(runs, run_files, counts)


def index_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents must be indexed, indexed again or removed, by the saved weights and the file listing."""
    runs = _runs(spark, data_dir).select("run_id", "started_at")
    saved = R.current_rows_per_document(_saved(spark, data_dir), runs).select("doc_id", "run_id")
    files = read_table(spark, data_dir, "corpus_files")
    with_terms = read_corpus_files(spark, data_dir).where(F.size(text_terms("text")) > 0).select("doc_id").distinct()
    listed = (listing.readable_files(files).join(files.select("file_id", "modified_at"), "file_id").join(with_terms, "doc_id", "left_semi")
              .groupBy("doc_id").agg(F.max("modified_at").alias("modified_at")))
    return R.compare_with_listing(saved, runs, listed)


def reindex_changed_files(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The saved weights brought up to date with the listed files, and the scores of the whole corpus.

    New and changed documents are read again, removed ones dropped, and the
    others keep their saved rows.  The new matrix is written as a table.
    """
    status = cut_lineage(index_freshness(spark, data_dir).select("doc_id", "status"))
    lines = read_corpus_files(spark, data_dir).join(status.where("status IN ('new', 'stale')"), "doc_id", "left_semi")
    saved = R.current_rows_per_document(_saved(spark, data_dir), _runs(spark, data_dir).select("run_id", "started_at"))
    kept = saved.join(status.where("status = 'current'"), "doc_id", "left_semi").select("term", "doc_id", "wf")
    target = path or fresh_dir(spark, "reindexed-weights")
    log_weights(term_counts(tokenize(lines))).union(kept).write.mode("errorifexists").parquet(target)
    weights = spark.read.parquet(target)
    n_docs = listing.corpus_size(read_table(spark, data_dir, "corpus_files")).scalar()
    freq = document_frequency(weights, "wf")
    value = F.when(F.col("wf") == 0, F.lit(0.0)).otherwise(F.col("wf") * idf_column(n_docs, F.col("df")))
    return weights.join(freq, "term").select("term", "doc_id", "wf", value.alias("tfidf"))
