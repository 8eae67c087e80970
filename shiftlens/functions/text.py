"""Text helpers: integer ids from text, blank cleanup, URL parts and string fields.

The URL helpers follow plain string rules rather than a URL parser: asking for
parameter ``id`` also matches inside ``uid=``, and a ``#fragment`` stays in the
path. Spark's ``parse_url`` would return NULL for text without a scheme.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftlens.functions.dates import col_of

# Schemes removed before taking a URL's host, and before taking its path.
HOST_SCHEMES = ["android-app://", "http://", "https://"]
PATH_SCHEMES = ["http://", "https://"]

_INT_RANGE = {"bigint": 19, "int": 10, "smallint": 5, "tinyint": 3}


def digits_to_integer(text: str | Column, kind: str = "bigint") -> Column:
    """Trimmed text of ASCII digits only (leading zeros allowed) as an integer;
    NULL for anything else or for values outside the type's range."""
    trimmed = F.trim(col_of(text))
    return F.when(trimmed.rlike("^[0-9]+\\z"), trimmed.try_cast(kind))


def blank_to_null(df: DataFrame) -> DataFrame:
    """Replace the empty string with NULL in every string column; keep order and types."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            c = F.when(c != F.lit(""), c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def remove_all(text: Column, needles: list[str]) -> Column:
    for needle in needles:
        text = F.replace(text, F.lit(needle), F.lit(""))
    return text


def before_first(text: Column, sep: str) -> Column:
    """Text before the first ``sep``; the whole text when it has none."""
    return F.split_part(text, F.lit(sep), F.lit(1))


def url_host(url: str | Column) -> Column:
    stripped = remove_all(col_of(url), HOST_SCHEMES)
    return before_first(before_first(stripped, "/"), "?")


def url_path(url: str | Column) -> Column:
    """Path without the leading slash or the query string.

    After removing the http(s) scheme: the text after the first '/'; with no
    '/', the text from the first '?' (or the whole text); then cut before '?'.
    """
    stripped = remove_all(col_of(url), PATH_SCHEMES)
    slash = F.instr(stripped, "/")
    question = F.instr(stripped, "?")
    after_first_slash = stripped.substr(slash + 1, F.length(stripped) + 1)
    from_question = F.when(question > 0, stripped.substr(question, F.length(stripped) + 1)
                           ).otherwise(stripped)
    chosen = F.when(slash > 0, after_first_slash).otherwise(from_question)
    return before_first(chosen, "?")


def url_parameter(url: str | Column, name: str) -> Column:
    """Text after the first ``name=`` up to the next '&'; NULL when absent or empty."""
    c = col_of(url)
    key = f"{name}="
    pos = F.instr(c, key)
    rest = c.substr(pos + len(key), F.length(c) + 1)
    value = F.split_part(rest, F.lit("&"), F.lit(1))
    return F.when(pos > 0, F.nullif(value, F.lit("")))


def position_of(needle: str | Column, haystack: str | Column) -> Column:
    """1-based position of ``needle`` in ``haystack``; 0 when absent."""
    return F.locate(needle, col_of(haystack)) if isinstance(needle, str) else F.instr(col_of(haystack), needle)


def right_chars(text: str | Column, n: int) -> Column:
    c = col_of(text)
    return F.when(F.lit(n) <= 0, F.lit("")).otherwise(F.right(c, F.lit(n)))


def split_part_of(text: str | Column, sep: str, part: int) -> Column:
    """1-based part of ``text`` split on ``sep``; empty when out of range."""
    return F.split_part(col_of(text), F.lit(sep), F.lit(part))
