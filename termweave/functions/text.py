"""Column expressions for splitting text into terms.

Terms keep their case and form.  A maximal run of letters, decimal digits and
``_`` (with combining marks inside or after it) is a term.  So is a maximal
run of any other characters, once space, TAB, VT and FF are trimmed where the
run touches a word; a non-empty line holding no word character at all is one
term, untouched.  Text is first split into lines at CRLF, CR or LF, so no term
spans a line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line terminators: CRLF, CR or LF.
LINE_BREAK = r"\r\n|\r|\n"

# One token.  The five alternatives are: a word; a whole line with no word
# character; a leading non-word run (trailing blanks trimmed); a trailing
# non-word run (leading blanks trimmed); and a non-word run between two words
# (blanks trimmed on both sides).  The same text works in Java regex and RE2.
TOKEN_PATTERN = (
    r"[\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*"
    r"|\A[^\p{L}\p{Nd}_]+\z"
    r"|\A[^\p{L}\p{Nd}_]*[^\p{L}\p{Nd}_ \t\x0B\f]"
    r"|[^\p{L}\p{Nd}_ \t\x0B\f][^\p{L}\p{Nd}_]*\z"
    r"|[^\p{L}\p{Nd}_ \t\x0B\f](?:[^\p{L}\p{Nd}_]*[^\p{L}\p{Nd}_ \t\x0B\f])?"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_lines(text) -> Column:
    """Array of the lines of ``text``; null stays null."""
    return F.split(_col(text), LINE_BREAK)


def line_terms(line) -> Column:
    """Array of the terms of one line, in order; an empty line gives []."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), F.lit(0))


def text_terms(text) -> Column:
    """Array of the terms of a text that may hold line breaks."""
    return F.flatten(F.transform(split_lines(text), lambda line: line_terms(line)))
