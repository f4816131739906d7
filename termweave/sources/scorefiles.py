"""Score text output (``term#####doc<TAB>value`` lines) as typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.scores import (
    can_render,
    is_score_line,
    parsed_columns,
    render_line,
)
from termweave.sources.textfiles import _paths, write_lines


def require_score_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``lines`` unchanged; any action fails on a malformed line, whatever columns it reads."""
    message = F.concat(F.lit("malformed score line: "), F.coalesce(line_col, F.lit("<null>")))
    return lines.where(F.when(is_score_line(line_col), F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = (), line_col: str = "line") -> DataFrame:
    """``(*keep, term, doc_id, value)`` for every row; fails on a malformed line.

    The error names the offending line.  Numbers that do not parse become 0.0.
    The checked line is declared non-null, so the optimizer infers no
    null filter from later joins and never moves the check below a
    filter that selects the rows to parse.
    """
    line = F.col(line_col)
    checked = F.coalesce(F.when(is_score_line(line), line).otherwise(
        F.raise_error(F.concat(F.lit("malformed score line: "), F.coalesce(line, F.lit("<null>"))))),
        F.lit(""))
    return lines.select(*keep, checked.alias("_line")).select(*keep, *parsed_columns("_line"))


def parse_lines_quarantined(lines: DataFrame, keep: tuple[str, ...] = (),
                            line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """``(parsed, quarantine)``: well-formed rows parsed, the rest set aside unchanged.

    Every input row lands in exactly one of the two.
    """
    ok = is_score_line(line_col)
    parsed = lines.where(ok).select(*keep, *parsed_columns(line_col))
    quarantine = lines.where(~ok).select(*keep, line_col)
    return parsed, quarantine


def failed_score_files(lines: DataFrame) -> DataFrame:
    """``(run_id, out_file, line_no, line)``: each file of ``lines`` that holds a malformed line, with the first one."""
    first = F.min(F.struct("line_no", "line")).alias("first")
    return (lines.where(~is_score_line("line")).groupBy("run_id", "out_file").agg(first)
            .select("run_id", "out_file", "first.line_no", "first.line"))


def read_score_files(spark: SparkSession, paths, value_col: str = "value") -> DataFrame:
    """``(term, doc_id, value_col)`` from score text files; fails on a malformed line."""
    raw = spark.read.text(_paths(paths)).withColumnRenamed("value", "line")
    return parse_lines(require_score_lines(raw)).withColumnRenamed("value", value_col)


def render_scores(scores: DataFrame, value_col: str) -> tuple[DataFrame, DataFrame]:
    """``(lines, rejects)``: text lines for pairs the format carries, the rest set aside.

    ``lines`` has ``key`` (term#####doc, the output order) and ``line``.
    """
    ok = can_render("doc_id")
    lines = scores.where(ok).select(
        F.concat("term", F.lit("#####"), "doc_id").alias("key"),
        render_line("term", "doc_id", value_col).alias("line"))
    rejects = scores.where(~ok).select("term", "doc_id", value_col)
    return lines, rejects


def write_scores(scores: DataFrame, path: str, value_col: str, order: str | None = "key",
                 rejects_path: str | None = None) -> DataFrame:
    """Write ``term#####doc<TAB>value`` lines to the new folder ``path``.

    ``order`` is ``"key"`` (byte order of ``term#####doc``, as count and
    weight output is sorted), ``"term"`` (by term, then document, as score
    output grouped by term is) or ``None`` (no sort).  Pairs whose id would
    not read back are written to ``rejects_path`` (Parquet) when given; they
    are returned either way.  Fails if ``path`` exists.
    """
    if order not in ("key", "term", None):
        raise ValueError(f"order must be 'key', 'term' or None, got {order!r}")
    lines, rejects = render_scores(scores, value_col)
    if order == "term":
        lines = scores.where(can_render("doc_id")).select(
            "term", "doc_id", render_line("term", "doc_id", value_col).alias("line"))
        write_lines(lines, path, order_by=[F.col("term"), F.col("doc_id")])
    else:
        write_lines(lines, path, order_by=F.col("key") if order == "key" else None)
    if rejects_path:
        rejects.write.mode("errorifexists").parquet(rejects_path)
    return rejects
