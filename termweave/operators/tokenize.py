"""Corpus to token occurrences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import line_terms, split_lines


def tokenize(corpus: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """One row ``(id_col, *keep, term)`` per token occurrence.

    Rows sharing an id form one document, so a document may span many rows
    (lines of a file, turns of a conversation).  A null id drops the row;
    null or empty text yields no tokens.  Two generators (lines, then terms)
    keep the whole expansion inside generated code.
    """
    cols = [id_col, *keep]
    lines = (corpus.where(F.col(id_col).isNotNull())
             .select(*cols, F.explode(split_lines(text_col)).alias("_line")))
    return lines.select(*cols, F.explode(line_terms("_line")).alias("term"))
