"""The ``term#####doc<TAB>value`` text line format: parsing and rendering.

A line is a term, the delimiter ``#####``, a document id, a TAB and a value.
Parsing splits at the last TAB (the value holds none) and at the last
``#####`` before it, so terms ending in ``#``, holding ``#####`` or a TAB, and
document ids holding ``=`` all survive.  Term and id must be non-empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIMITER = "#####"

# term, then the last '#####', then an id free of '#####', then the last TAB and a value.
LINE_PATTERN = r"(?s)\A(.+)#####((?:(?!#####).)+)\t([^\t]*)\z"

# A decimal number with optional sign and exponent and surrounding blanks,
# or one of NaN, Infinity, -Infinity.
NUMBER_PATTERN = r"\A\s*(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|-?Infinity)\s*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_score_line(line) -> Column:
    """True when ``line`` has a term, the delimiter, an id, a TAB and a value."""
    return F.coalesce(_col(line).rlike(LINE_PATTERN), F.lit(False))


def line_part(line, group: int) -> Column:
    return F.regexp_extract(_col(line), LINE_PATTERN, group)


def parse_value(text) -> Column:
    """The value as a double; anything not a number (empty included) is 0.0."""
    text = _col(text)
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text, F.lit(" \t\n\u000b\f\r")).try_cast("double")) \
        .otherwise(F.lit(0.0))


def parsed_columns(line) -> list[Column]:
    """``term, doc_id, value`` columns of a well-formed line."""
    return [line_part(line, 1).alias("term"), line_part(line, 2).alias("doc_id"),
            F.coalesce(parse_value(line_part(line, 3)), F.lit(0.0)).alias("value")]


def can_render(doc_id) -> Column:
    """Whether an id reads back unchanged: no leading '#', no '#####', CR or LF."""
    d = _col(doc_id)
    return ~(d.startswith("#") | d.contains(DELIMITER) | d.contains("\r") | d.contains("\n"))


def render_value(value) -> Column:
    """Text of a value: integers in plain decimal, doubles in shortest round-trip form."""
    return _col(value).cast("string")


def render_line(term, doc_id, value) -> Column:
    """``term#####doc<TAB>value``."""
    return F.concat(_col(term), F.lit(DELIMITER), _col(doc_id), F.lit("\t"), render_value(value))
