"""Whitespace, tokens and key/count pairs, as a line-oriented map step sees them.

Lines are split the way Python 3's ``str.split()`` splits them: at runs of its 29 whitespace
characters. Java's ``\\s`` knows only 6 of them, so the class is spelled out. The same pattern
works in Spark (Java regex) and in RE2-based engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python 3 whitespace (str.isspace): U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680,
# U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
PY_WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
PY_WHITESPACE_RUN = PY_WHITESPACE_CLASS + "+"

# A count written as base-10 digits with an optional sign and nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing whitespace (all 29 characters, unlike ``trim``)."""
    return F.regexp_replace(col, f"^{PY_WHITESPACE_RUN}|{PY_WHITESPACE_RUN}$", "")


def tokens(col: Column) -> Column:
    """Array of the non-empty whitespace-separated pieces of a line; case and punctuation kept."""
    return F.filter(F.split(col, PY_WHITESPACE_RUN), lambda t: t != F.lit(""))


def integer_text(col: Column, type_name: str = "bigint") -> Column:
    """The value of text that is an optionally signed base-10 integer, else NULL.

    Unlike a plain cast, surrounding spaces, decimals and exponents do not count as integers.
    Values that do not fit ``type_name`` are NULL as well.
    """
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast(type_name))


def split_first_tab(col: Column) -> tuple[Column, Column]:
    """(key, rest) of a ``key<TAB>rest`` line, split at the first tab only; rest is NULL without a tab."""
    parts = F.split(col, "\t", 2)
    return parts.getItem(0), F.get(parts, 1)


def format_pair(key: Column, value: Column) -> Column:
    """``key<TAB>value`` text, unquoted."""
    return F.concat_ws("\t", key, value.cast("string"))
