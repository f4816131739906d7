"""Column expressions for file paths and path-list arguments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path) -> Column:
    """Text after the last '/', kept whole (spaces, '%', '+', '=', '#')."""
    return F.substring_index(_col(path), "/", -1)


def is_hidden(name) -> Column:
    """A base name starting with '_' or '.' marks a file that is not read."""
    name = _col(name)
    return name.startswith("_") | name.startswith(".")


def decoded_file_name(encoded) -> Column:
    """Percent-decode a file name from a file URI, keeping a literal '+'."""
    return F.url_decode(F.replace(_col(encoded), F.lit("+"), F.lit("%2B")))


def trim_blanks(c) -> Column:
    """Strip white space (not only spaces) from both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def split_path_list(arg) -> Column:
    """Split a comma-separated path argument outside braces into trimmed, non-empty pieces.

    Braces may be nested: '/a/{x,{y,z}},/b' gives '/a/{x,{y,z}}' and '/b'.
    """
    def step(seen: Column, char: Column) -> Column:
        depth = F.greatest(F.lit(0), seen["depth"] + F.when(char == "{", 1).when(char == "}", -1).otherwise(0))
        cut = (char == ",") & (seen["depth"] == 0)
        return F.struct(depth.alias("depth"), F.concat(seen["text"], F.when(cut, "\0").otherwise(char)).alias("text"))

    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    marked = F.aggregate(F.split(_col(arg), ""), start, step, lambda seen: seen["text"])
    pieces = F.transform(F.split(marked, "\0"), trim_blanks)
    return F.filter(pieces, lambda p: p != F.lit(""))


def split_path_list_local(arg: str) -> list[str]:
    """The same split for a path argument held by the caller."""
    out, depth, cur = [], 0, []
    for ch in arg:
        if ch == "{":
            depth += 1
        elif ch == "}" and depth:
            depth -= 1
        if ch == "," and depth == 0:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return [p.strip() for p in out if p.strip()]


def folder_name(path) -> Column:
    """Text before the last '/'."""
    return F.regexp_replace(_col(path), "/[^/]*$", "")


def glob_regex(path) -> Column:
    """The regular expression of a path pattern: '*' and '?' stay within a folder name, '{a,b}' is either text.

    Braces that do not pair up stand for themselves.
    """
    def depth(now: Column, char: Column) -> Column:
        return F.when(now < 0, now).otherwise(now + F.when(char == "{", 1).when(char == "}", -1).otherwise(0))

    paired = F.aggregate(F.split(_col(path), ""), F.lit(0), depth) == 0
    plain = F.regexp_replace(_col(path), r"[.+^$|()\[\]\\]", r"\\$0")
    plain = F.replace(F.replace(plain, F.lit("?"), F.lit("[^/]")), F.lit("*"), F.lit("[^/]*"))
    either = plain
    for sign, regex in (("{", "(?:"), ("}", ")"), (",", "|")):
        either = F.replace(either, F.lit(sign), F.lit(regex))
    return F.concat(F.lit("^(?:"), F.when(paired, either).otherwise(F.regexp_replace(plain, "[{}]", r"\\$0")), F.lit(r")\z"))


def fixed_folder(path) -> Column:
    """The folder that every match of a path pattern lies in, as far as the pattern names it outright."""
    return F.regexp_extract(_col(path), "^([^*?{]*)/", 1)
