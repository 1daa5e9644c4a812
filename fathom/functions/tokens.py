"""Tokenizers as Column expressions.

Two splitting rules occur in line-oriented jobs:

* ``whitespace_tokens``: maximal runs of characters other than space, tab, newline,
  carriage return and form feed. No token is ever empty; case, punctuation and other
  Unicode white space stay inside tokens.
* ``split_keep_inner``: cut at every occurrence of a literal separator, drop trailing
  empty fields, keep leading and inner empty fields. A line without the separator is a
  single field (so an empty line is one empty field) and a line made only of
  separators has no fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five characters that separate whitespace tokens: space, tab, newline, carriage
# return and form feed.
WHITESPACE_TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def whitespace_tokens(line: Column) -> Column:
    """Array of the non-empty whitespace-separated tokens of ``line``."""
    return F.regexp_extract_all(line, F.lit(WHITESPACE_TOKEN_PATTERN), 0)


def _literal_regex(sep: str) -> str:
    return "\\Q" + sep + "\\E"


def split_keep_inner(line: Column, sep: str) -> Column:
    """Array of fields of ``line`` cut at ``sep``, trailing empty fields removed."""
    pattern = _literal_regex(sep)
    stripped = F.regexp_replace(line, "(" + pattern + ")+\\z", "")
    return (
        F.when(line.isNull(), F.lit(None))
        .when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern))
    )
