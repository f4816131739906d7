"""Merging, comparing and checking the outputs and arguments of earlier runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.paths import fixed_folder, folder_name, glob_regex, split_path_list, trim_blanks
from termweave.operators.weights import idf_column, log_weight

LONG_MAX = "9223372036854775807"


def latest_value_per_pair(values: DataFrame, runs: DataFrame) -> DataFrame:
    """``(term, doc_id, value, run_id)``: the value of the latest run holding each pair.

    ``values(run_id, term, doc_id, value)`` and ``runs(run_id, started_at)``.
    Among several values of that run the largest wins (NaN above numbers).
    One aggregate with a partial step, so a hot pair is combined map-side.
    """
    best = F.max(F.struct("started_at", "run_id", "value")).alias("best")
    return (values.join(runs.select("run_id", "started_at"), "run_id")
            .groupBy("term", "doc_id").agg(best)
            .select("term", "doc_id", F.col("best.value").alias("value"), F.col("best.run_id").alias("run_id")))


def _relative_differs(a: Column, b: Column, tol: float = 1e-9) -> Column:
    both_nan = F.isnan(a) & F.isnan(b)
    same = (a == b) | both_nan
    scale = F.greatest(F.abs(a), F.abs(b))
    finite = ~(F.isnan(a) | F.isnan(b)) & (F.abs(a) < F.lit(float("inf"))) & (F.abs(b) < F.lit(float("inf")))
    return ~same & (~finite | (F.abs(a - b) > F.lit(tol) * scale))


def diff_runs(a: DataFrame, b: DataFrame, tol: float = 1e-9) -> DataFrame:
    """``(term, doc_id, status, value_a, value_b)`` for pairs that differ between two runs.

    ``a`` and ``b`` hold ``(term, doc_id, value)``.  A pair only in ``b`` is
    'added', only in ``a`` 'removed'; with several distinct values on either
    side it is 'ambiguous'; with one value each it is 'changed' when they
    differ by more than ``tol`` relative (NaN equals NaN).  Unchanged pairs
    are left out.  Each side is reduced to one row per pair before the join.
    """
    def side(df: DataFrame, suffix: str) -> DataFrame:
        return (df.groupBy("term", "doc_id")
                .agg(F.count_distinct(F.col("value")).alias(f"n_{suffix}"),
                     F.max("value").alias(f"v_{suffix}"),
                     F.lit(True).alias(f"in_{suffix}")))

    joined = side(a, "a").join(side(b, "b"), ["term", "doc_id"], "full")
    in_a = F.coalesce("in_a", F.lit(False))
    in_b = F.coalesce("in_b", F.lit(False))
    amb_a = F.coalesce(F.col("n_a") > 1, F.lit(False))
    amb_b = F.coalesce(F.col("n_b") > 1, F.lit(False))
    status = (F.when(~in_a, F.lit("added"))
              .when(~in_b, F.lit("removed"))
              .when(amb_a | amb_b, F.lit("ambiguous"))
              .when(_relative_differs(F.col("v_a"), F.col("v_b"), tol), F.lit("changed")))
    return (joined.select("term", "doc_id", status.alias("status"),
                          F.when(in_a & ~amb_a, F.col("v_a")).alias("value_a"),
                          F.when(in_b & ~amb_b, F.col("v_b")).alias("value_b"))
            .where(F.col("status").isNotNull()))


def document_count_argument(arg) -> tuple[Column, Column]:
    """``(n_docs, status)`` for a raw document-count argument.

    Surrounding white space is ignored.  Status is 'missing', 'not_integer',
    'not_positive', 'too_large' or 'valid'; ``n_docs`` is set only when valid.
    """
    raw = F.col(arg) if isinstance(arg, str) else arg
    text = trim_blanks(raw)
    digits = F.regexp_replace(F.regexp_replace(text, r"^[+-]", ""), r"^0+", "")
    negative = text.startswith("-")
    is_zero = digits == F.lit("")
    too_large = (F.length(digits) > len(LONG_MAX)) | (
        (F.length(digits) == len(LONG_MAX)) & (digits > F.lit(LONG_MAX)))
    status = (F.when(raw.isNull() | (text == ""), F.lit("missing"))
              .when(~text.rlike(r"^[+-]?[0-9]+$"), F.lit("not_integer"))
              .when(negative | is_zero, F.lit("not_positive"))
              .when(too_large, F.lit("too_large"))
              .otherwise(F.lit("valid")))
    n_docs = F.when(status == "valid", digits.try_cast("bigint"))
    return n_docs, status


def expand_paths(runs: DataFrame, id_col: str = "run_id", arg_col: str = "input_paths") -> DataFrame:
    """``(id, pos, path)``: one row per path pattern of a comma-separated argument."""
    return runs.select(id_col, F.posexplode(split_path_list(arg_col)).alias("pos", "path")) \
        .select(id_col, F.col("pos").cast("bigint").alias("pos"), "path")


def current_rows_per_document(weights: DataFrame, runs: DataFrame) -> DataFrame:
    """``(term, doc_id, wf, run_id)``: each document's rows from its latest run only.

    ``weights(run_id, term, doc_id, wf)``; ``runs(run_id, started_at)``.
    The latest run per document is found on ``(doc_id, run_id)`` pairs,
    which are far fewer than weight rows, and joined back; a document's
    older rows are dropped even for terms its latest run lacks.  A pair
    with several weights in that run keeps the largest.
    """
    w = weights.join(runs.select("run_id", "started_at"), "run_id")
    latest = (w.groupBy("doc_id", "run_id").agg(F.first("started_at").alias("started_at"))
              .groupBy("doc_id").agg(F.max(F.struct("started_at", "run_id")).alias("best"))
              .select("doc_id", F.col("best.run_id").alias("run_id")))
    return (w.join(latest, ["doc_id", "run_id"])
            .groupBy("term", "doc_id").agg(F.max("wf").alias("wf"), F.first("run_id").alias("run_id")))


def refresh_scores(old_weights: DataFrame, old_scores: DataFrame, new_weights: DataFrame) -> DataFrame:
    """``(term, doc_id, tfidf)`` of ``new_weights``, reusing ``old_scores`` where nothing changed.

    A score depends on its weight, its term's ``df`` and ``N``.  When ``N``
    is unchanged, old scores are kept for documents whose rows are all
    unchanged and terms whose ``df`` is unchanged; every other pair of the
    new matrix is scored again.  When ``N`` changed every pair is rescored.
    ``df`` counts documents with a positive weight and a zero weight scores
    0.0, as in ``score``.
    """
    def freq(w: DataFrame) -> DataFrame:
        return w.groupBy("term").agg(F.count_if(F.col("wf") > 0).alias("df"))

    def size(w: DataFrame) -> Column:
        return w.agg(F.count_distinct("doc_id")).scalar()

    n_old, n_new = size(old_weights), size(new_weights)
    same_n = n_old == n_new
    df_old, df_new = freq(old_weights), freq(new_weights)
    changed_terms = (df_old.withColumnRenamed("df", "d0").join(df_new, "term", "full")
                     .where(~F.col("d0").eqNullSafe(F.col("df"))).select("term"))
    changed_docs = (old_weights.select("term", "doc_id", F.col("wf").alias("w0"))
                    .join(new_weights.select("term", "doc_id", "wf"), ["term", "doc_id"], "full")
                    .where(~F.col("w0").eqNullSafe(F.col("wf"))).select("doc_id").distinct())
    kept = (old_scores.where(same_n)
            .join(changed_docs, "doc_id", "left_anti").join(changed_terms, "term", "left_anti")
            .select("term", "doc_id", "tfidf"))
    flagged = (new_weights.join(changed_docs.withColumn("doc_changed", F.lit(True)), "doc_id", "left")
               .join(changed_terms.withColumn("term_changed", F.lit(True)), "term", "left"))
    redo = flagged.where(~same_n | F.col("doc_changed").isNotNull() | F.col("term_changed").isNotNull())
    value = F.when(F.col("wf") == 0, F.lit(0.0)).otherwise(
        F.col("wf") * F.log10(n_new.cast("double") / F.col("df").cast("double")))
    rescored = redo.select("term", "doc_id", "wf").join(df_new, "term").select("term", "doc_id", value.alias("tfidf"))
    return kept.unionByName(rescored)


def match_listing(paths: DataFrame, files: DataFrame) -> DataFrame:
    """``(path, file_id)``: which files of ``files(file_id, path)`` each pattern of ``paths(path)`` reads.

    A pattern reads a file if it matches the file's path or that of its
    folder.  Both sides meet on the folder that the pattern names outright,
    so a pattern is only tried on files below it.
    """
    patterns = paths.select("path").distinct().select("path", glob_regex("path").alias("regex"), fixed_folder("path").alias("below"))
    names = F.split(folder_name("path"), "/")
    folder = F.when(folder_name("path") == "", "/").otherwise(folder_name("path"))
    folders = F.transform(F.sequence(F.lit(1), F.size(names)), lambda depth: F.array_join(F.slice(names, 1, depth), "/"))
    listed = files.select("file_id", F.col("path").alias("file"), folder.alias("folder"), F.explode(folders).alias("below"))
    return (patterns.join(listed, "below").where(F.rlike("file", F.col("regex")) | F.rlike("folder", F.col("regex")))
            .select("path", "file_id"))


def replay_scores(runs: DataFrame, run_files: DataFrame, counts: DataFrame) -> DataFrame:
    """``(run_id, term, doc_id, tfidf)`` of all ``runs(run_id, n_docs)`` at once.

    ``run_files(run_id, file_id)`` has a row each time a run reads a file, and
    ``counts(file_id, doc_id, term, tf)`` the terms of each file.  A file's
    text is counted once however many runs read it.
    """
    read = run_files.groupBy("run_id", "file_id").agg(F.count(F.lit(1)).alias("times"))
    tf = counts.join(read, "file_id").groupBy("run_id", "term", "doc_id").agg(F.sum(F.col("tf") * F.col("times")).alias("tf"))
    df = tf.groupBy("run_id", "term").agg(F.count_if(F.col("tf") > 0).alias("df"))
    scored = tf.join(df, ["run_id", "term"]).join(runs.select("run_id", "n_docs"), "run_id")
    return scored.select("run_id", "term", "doc_id", (log_weight("tf") * idf_column(F.col("n_docs"), F.col("df"))).alias("tfidf"))


def compare_with_listing(saved: DataFrame, runs: DataFrame, listed: DataFrame) -> DataFrame:
    """``(doc_id, status, modified_at, indexed_at)``: what to index, index again or remove.

    ``saved(doc_id, run_id)`` are the documents with weights, ``runs(run_id,
    started_at)`` when they were made, ``listed(doc_id, modified_at)`` those
    there are now.
    """
    indexed = saved.distinct().join(runs.select("run_id", F.col("started_at").alias("indexed_at")), "run_id").drop("run_id")
    status = (F.when(F.col("indexed_at").isNull(), "new").when(F.col("modified_at").isNull(), "removed")
              .when(F.col("modified_at") > F.col("indexed_at"), "stale").otherwise("current"))
    return listed.join(indexed, "doc_id", "full").select("doc_id", status.alias("status"), "modified_at", "indexed_at")
