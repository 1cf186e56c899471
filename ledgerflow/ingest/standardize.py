"""Map each file's lines to the standard schema of its feed.

File layouts are joined to the lines as data instead of adding branches to the query plan. The plan
is therefore the same size for a million files in a thousand layouts as for a single file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    struct,
    transform,
    when,
)

from ledgerflow.functions.billing import (
    known_shipment_type,
    normalize_name,
    normalize_status,
)
from ledgerflow.functions.csv_fields import nullify_markers
from ledgerflow.functions.dates import DATE_FORMATS, parse_date
from ledgerflow.functions.money import parse_amount
from ledgerflow.functions.text import matches, strip
from ledgerflow.ingest.free_dates import (
    rank_date_candidates,
    day_first_vote_margins,
    with_date_candidates,
)
from ledgerflow.ingest.intake import data_lines, has_extra_fields
from ledgerflow.ingest.rules import ROW_FILTER_RULES
from ledgerflow.operators.joins import Lookup
from ledgerflow.policy import DEFAULT_POLICY, Policy
from ledgerflow.schema import AMOUNT_COLUMNS, STANDARD_COLUMNS
from ledgerflow.sources.landing import Landing

# Typed columns are always parsed. Text columns are cleaned only where their own rule fired.
_CLEANERS = {
    "client_name": normalize_name,
    "status": normalize_status,
    "shipment_type": known_shipment_type,
}
_CODE_COLUMNS = ("invoice_id", "client_id", "shipment_type")


def standardize(
    landing: Landing, layouts: Lookup, feed: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the feed's valid lines as `file_path`, `line_no` and the standard columns.

    Surrounding whitespace in ids and shipment types is ignored during validation but preserved in
    the output, unless the policy trims it. An untrimmed id is a distinct key, and an untrimmed
    shipment type gets no discount.
    """
    columns = STANDARD_COLUMNS[feed]
    files = layouts.where(col("feed") == feed).select(
        "width",
        "header_line_no",
        "screens",
        transform("fired", lambda rule: rule.isNotNull()).alias("has_fired"),
        *(role_index(column).alias(f"{column}_index") for column in columns),
    )
    cells = {
        column: nullify_markers(get("fields", f"{column}_index")) for column in columns
    }
    mapped = get_valid_lines(landing, files, feed).withColumns(cells)
    start_date = parse_date("start_date", (*DATE_FORMATS, *policy.extra_date_forms))
    if policy.own_date_conventions:
        lines = data_lines(landing, files, [feed]).where(~has_extra_fields())
        date_candidates = with_date_candidates(
            lines.select("file_path", cells["start_date"].alias("cell"))
        )
        conventions = Lookup.of(
            date_candidates.groupBy("file_path").agg(*day_first_vote_margins()),
            "file_path",
        )
        mapped = conventions.join(
            with_date_candidates(mapped.withColumn("cell", col("start_date")))
        )
        start_date = coalesce(*rank_date_candidates().values(), start_date)

    def clean_column(column: str) -> Column:
        value = col(column)
        if column == "start_date":
            return start_date
        if column in AMOUNT_COLUMNS:
            return parse_amount(value)
        if column in _CLEANERS:
            rule_fired = get("has_fired", f"{column}_index")
            value = when(rule_fired, _CLEANERS[column](value)).otherwise(value)
        return strip(value) if policy.trim_codes and column in _CODE_COLUMNS else value

    return mapped.select(
        "file_path", "line_no", *(clean_column(name).alias(name) for name in columns)
    )


def get_valid_lines(landing: Landing, files: Lookup, feed: str) -> DataFrame:
    """Return the `data_lines` that have no extra fields and pass their file's row filters (`screens`)."""
    return data_lines(landing, files, [feed]).where(
        ~has_extra_fields() & _first_failed_filter().isNull()
    )


def get_rejected_lines(landing: Landing, layouts: Lookup) -> DataFrame:
    """Return the data lines that `standardize` rejects, with the reason and the offending column."""
    files = layouts.select("width", "header_line_no", "screens")
    lines = data_lines(landing, files).where(
        has_extra_fields() | _first_failed_filter().isNotNull()
    )
    return lines.withColumn(
        "failed", when(~has_extra_fields(), _first_failed_filter())
    ).select(
        "file_path",
        "line_no",
        "feed",
        coalesce("failed.rule", lit("too_many_fields")).alias("reason"),
        "failed.column_no",
        "line",
    )


def role_index(role: str) -> Column:
    """Return the zero-based index of the layout's column with `role`, or -1 if there is none."""
    return (array_position("roles", role) - 1).cast("int")


def source_order() -> Column:
    """Return the sort key for row precedence: file path, then line number. Arrival time is ignored."""
    return struct("file_path", "line_no")


def _first_failed_filter() -> Column:
    """Return the leftmost row filter in the file's `screens` that the line fails, or null."""

    def fails_filter(row_filter: Column) -> Column:
        field = get("fields", row_filter.column_no - 1)
        checks = (
            when(row_filter.rule == rule, matches(field, pattern))
            for rule, pattern in ROW_FILTER_RULES.items()
        )
        return ~coalesce(*checks)

    return get(F.filter("screens", fails_filter), 0)
