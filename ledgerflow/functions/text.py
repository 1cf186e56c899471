"""Trimming, matching and case conversion with consistent handling of Unicode whitespace."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, translate

from ledgerflow.functions.columns import as_column

# Characters with the Unicode White_Space property. Spark's `trim` only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)
_PADDING_PATTERN = r"\p{IsWhite_Space}*+"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def whole(pattern: str) -> str:
    """Anchor `pattern` to match the entire string, allowing surrounding whitespace."""
    return rf"\A{_PADDING_PATTERN}(?:{pattern}){_PADDING_PATTERN}\z"


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the trimmed text fully matches `pattern`. Null input returns false."""
    return as_column(text).rlike(whole(pattern)).eqNullSafe(True)


def ascii_lower(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column | str) -> Column:
    return translate(text, ascii_lowercase, ascii_uppercase)
