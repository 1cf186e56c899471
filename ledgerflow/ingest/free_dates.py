"""Parse free-form dates beyond `DATE_FORMATS`, inferring the convention per file and column."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    equal_null,
    isnotnull,
    isnull,
    lit,
    when,
)

from ledgerflow.functions.dates import DATE_FORMATS, DateFormat, parse_date
from ledgerflow.functions.text import strip
from ledgerflow.ingest.intake import LandingScan, explode_cells
from ledgerflow.operators.joins import Lookup

_WEEKDAY_PATTERN = r"(?i:(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*\.?,? +)?"
_MONTH_PATTERN = r"<Mon>(?i:uary|ruary|ch|il|e|y|ust|t|tember|ober|ember)?\.?"
_DAY_PATTERN = r"<D>(?i:st|nd|rd|th|\.)?"
_SEPARATOR_PATTERN = "[-/ ,]+"
_TIME_PATTERN = r"(?i:(?:T|,? +(?:at +)?)[0-9]{1,2}(?::[0-9]{2}){1,2}(?:\.[0-9]+)? *(?:[ap]m)? *(?:Z|UTC|GMT)?)?"


def _build_formats(*templates: str) -> tuple[DateFormat, ...]:
    return tuple(
        DateFormat(_WEEKDAY_PATTERN + template + _TIME_PATTERN)
        for template in templates
    )


# Formats for each date convention. Only `day_first` and `month_first` can match the same text.
FORMATS_BY_CONVENTION = {
    "year_first": (
        DATE_FORMATS[0],
        *_build_formats(
            "<Y>[-/.]<M>[-/.]<D>", "(?=(?:19|20)[0-9]{6})<Y><M>(?=[0-9]{2})<D>"
        ),
    ),
    "month_name": _build_formats(
        f"{_DAY_PATTERN}(?i: of)?{_SEPARATOR_PATTERN}{_MONTH_PATTERN}{_SEPARATOR_PATTERN}<Y>",
        f"{_DAY_PATTERN}{_SEPARATOR_PATTERN}{_MONTH_PATTERN}{_SEPARATOR_PATTERN}'?<y>",
        f"{_MONTH_PATTERN}{_SEPARATOR_PATTERN}{_DAY_PATTERN}{_SEPARATOR_PATTERN}<Y>",
    ),
    "day_first": _build_formats("<D>[-/.]<M>[-/.]<Y>", "<D>[-/.]<M>[-/.]<y>"),
    "month_first": _build_formats("<M>[-/.]<D>[-/.]<Y>", "<M>[-/.]<D>[-/.]<y>"),
}
FREE_FORM_FORMATS = tuple(
    fmt for formats in FORMATS_BY_CONVENTION.values() for fmt in formats
)

# Cheap prefilter that avoids parsing most cells. Matches 1/2/3, "1st May", "May 1,", or a bare number.
_DATE_LIKE_PATTERN = (
    "[0-9][-/.][0-9]++[-/.][0-9]"
    "|[0-9][a-zA-Z]*+[-/ ,.]++[a-zA-Z]"
    "|[a-zA-Z][-/ ,.]++[0-9]++[a-zA-Z]*+[-/ ,.]"
    r"|\A\W*+[0-9]{5}(?:[0-9]{3})?(?![0-9.,])"
)

# Epoch for spreadsheet serial dates. Only serials that fall in 1954 to 2064 are accepted.
_SERIAL_ORIGIN = date(1899, 12, 30)
_SERIAL_RANGE = (20_000, 60_000)


def parse_free_form_dates(scan: LandingScan, min_date_ratio: float = 0.4) -> DataFrame:
    """Return each non-null cell of every date column with its date and convention (`reading`), or nulls.

    A column is a date column if more than `min_date_ratio` of its rows parse under any convention.
    `is_guess` flags ambiguous dates resolved by the column's convention, and `is_new` flags dates that
    `DATE_FORMATS` misses or parses differently. The scan may use `plain_shape`.
    """
    cells_df = explode_cells(scan.rows()).where(isnotnull("cell"))
    column_stats = with_date_candidates(
        cells_df.where(col("cell").rlike(_DATE_LIKE_PATTERN))
    ).groupBy("file_path", "column_no")
    column_stats = column_stats.agg(
        count(coalesce(*FORMATS_BY_CONVENTION)).alias("n_dates"),
        *day_first_vote_margins(),
    )
    row_counts_df = (
        scan.row_shapes().groupBy("file_path").agg(F.sum("n_rows").alias("n_rows"))
    )
    column_stats = column_stats.join(row_counts_df, "file_path").where(
        col("n_dates") / col("n_rows") > min_date_ratio
    )

    candidates_df = with_date_candidates(
        Lookup.of(column_stats, "file_path", "column_no").join(cells_df)
    )
    ranked_candidates = rank_date_candidates()
    convention = coalesce(
        *(
            when(candidate.isNotNull(), name)
            for name, candidate in ranked_candidates.items()
        )
    )
    return candidates_df.withColumns(
        {"start_date": coalesce(*ranked_candidates.values()), "reading": convention}
    ).select(
        "file_path",
        "line_no",
        "column_no",
        "cell",
        "start_date",
        "reading",
        (col("day_first") != col("month_first")).eqNullSafe(True).alias("is_guess"),
        (~equal_null("start_date", parse_date("cell"))).alias("is_new"),
    )


def with_date_candidates(cells_df: DataFrame) -> DataFrame:
    """Parse `cell` into one candidate date column per convention in `FORMATS_BY_CONVENTION`."""
    return cells_df.withColumns(
        {
            name: parse_date("cell", formats)
            for name, formats in FORMATS_BY_CONVENTION.items()
        }
    )


def day_first_vote_margins() -> list[Column]:
    """Build the aggregates over `with_date_candidates` output that determine a column's convention.

    Each margin is the number of dates valid only as day-first minus the number valid only as
    month-first. `slash_lead` covers dates with slashes, and `dash_lead` those with dashes or dots.
    """
    vote = isnotnull("day_first").cast("int") - isnotnull("month_first").cast("int")
    has_slash = col("cell").contains("/")
    return [
        F.sum(when(has_slash, vote).otherwise(0)).alias("slash_lead"),
        F.sum(when(has_slash, 0).otherwise(vote)).alias("dash_lead"),
    ]


def rank_date_candidates() -> dict[str, Column]:
    """Return candidate date expressions in priority order; the first non-null one applies.

    Requires the columns from `with_date_candidates` and `day_first_vote_margins`. Ambiguous text like
    03/04/2024 follows the column's majority vote for its separator. On a tie, slashes default to
    month-first, and dashes and dots to day-first.
    """
    has_slash = col("cell").contains("/")
    prefers_day_first = when(has_slash, col("slash_lead") > 0).otherwise(
        col("dash_lead") >= 0
    )
    serial = strip("cell").try_cast("int")
    return {
        "year_first": col("year_first"),
        "month_name": col("month_name"),
        "day_first": when(prefers_day_first | isnull("month_first"), col("day_first")),
        "month_first": col("month_first"),
        "serial": when(
            serial.between(*_SERIAL_RANGE), date_add(lit(_SERIAL_ORIGIN), serial)
        ),
    }
