"""Parse CSV lines into arrays of fields.

Spark's CSV reader needs one schema per scan and cannot distinguish too few fields from too many.
Splitting lines with column expressions lets a single scan cover any number of files and layouts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from ledgerflow.functions.columns import typed_literal

# Field values treated as null (exact match only).
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'


def is_blank(line: Column) -> Column:
    return line.rlike(r"\A[ \t]*+\z")


def has_open_quote(line: Column) -> Column:
    """Check whether the line has an odd number of double quotes, as in a truncated upload."""
    return _count(line, '"') % 2 == 1


def opens_quoted_field(line: Column) -> Column:
    """Check whether the line ends with an unterminated quoted field."""
    return line.rlike(rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z')


def closes_quoted_field(line: Column) -> Column:
    """Check whether the line could terminate a multiline quoted field and complete its record."""
    return line.rlike(rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r?\z')


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Quotes inside an unquoted field are literal."""
    unquoted_fields = transform(_split_raw_fields(line), _unquote)
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))


def count_fields(line: Column) -> Column:
    return when(line.contains('"'), size(_split_raw_fields(line))).otherwise(
        _count(line, ",") + 1
    )


def classify_fields(
    line: Column, patterns: Mapping[str, str], default_code: str
) -> Column:
    """Encode each trimmed field as the one-letter key of its first matching pattern, or `default_code`.

    This is the ingestion hot path, so one regex classifies the whole line. A replacement cannot
    choose its output except by copying matched text, so a line listing all codes is first appended to
    each field. The alternative that matches the field then advances to its own code and captures it.
    """
    codes = "".join([*patterns, default_code])
    terminated_line = concat(replace(line, lit("\n"), lit("\t")), lit(","))
    suffix = f"\n{codes}\n"
    unquoted_fields = regexp_replace(
        terminated_line, f'(?:"({_QUOTED_CONTENT_PATTERN})"|([^,]*+)),', f"$1$2{suffix}"
    )
    fields = when(line.contains('"'), unquoted_fields).otherwise(
        replace(terminated_line, lit(","), lit(suffix))
    )

    padding = r"[\p{IsWhite_Space}&&[^\n]]*+"
    alternatives = "|".join(
        rf"(?:{pattern}){padding}\n{codes[:index]}"
        for index, pattern in enumerate([*patterns.values(), r"[^\n]*+"])
    )
    return regexp_replace(fields, rf"{padding}(?:{alternatives})(.)[^\n]*+\n", "$1")


def nullify_markers(field: Column) -> Column:
    """Replace values in `NULL_MARKERS` with null."""
    return when(
        ~array_contains(typed_literal(NULL_MARKERS, "array<string>"), field), field
    )


def _count(line: Column, character: str) -> Column:
    return octet_length(line) - octet_length(replace(line, lit(character)))


def _split_raw_fields(line: Column) -> Column:
    return regexp_extract_all(
        concat(line, lit(",")), lit(f'("{_QUOTED_CONTENT_PATTERN}"|[^,]*+),')
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)
