"""Scan a landing: route files to feeds, detect headers, and exclude malformed files and lines."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    elt,
    is_valid_utf8,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from ledgerflow.functions.csv_fields import (
    nullify_markers,
    count_fields,
    has_open_quote,
    is_blank,
    split_fields,
)
from ledgerflow.ingest.rules import rule_shape
from ledgerflow.operators.frames import reindex_by_values
from ledgerflow.operators.joins import Lookup
from ledgerflow.schema import FEEDS
from ledgerflow.sources.landing import Landing, infer_feed
from ledgerflow.storage.csv_tables import write_csv
from ledgerflow.storage.scratch import checkpoint

log = logging.getLogger(__name__)

_LINE_COUNTS = ("n_rows", "n_short", "n_too_long")


@dataclass(frozen=True)
class LandingScan:
    """File metadata and line counts collected in a single pass over a landing.

    `files` holds each feed file's `feed`, `file_state`, `reason` (if unreadable), `headers`,
    `width` (number of header fields), `header_line_no` and `common_shape` (most frequent shape).
    `tallies` counts each file's non-blank lines by `shape`, including the header.
    """

    landing: Landing
    files: Lookup
    tallies: DataFrame

    def read_files(self, *extra_columns: Column | str) -> Lookup:
        """Return the readable files with the columns `data_lines` requires, plus `extra_columns`."""
        is_read = col("file_state") == "read"
        return self.files.where(is_read).select(
            "header_line_no", "width", *extra_columns
        )

    def line_shapes(self) -> DataFrame:
        """Return the data line count, `n_rows`, per readable file and shape.

        The header is not counted, but its shape is retained even with a count of 0, so that
        header-only files still appear in the result.
        """
        has_header = col("first.line_no") == col("header_line_no")
        return (
            self.read_files("feed")
            .join(self.tallies)
            .select(
                "file_path",
                "feed",
                "shape",
                "width",
                (col("n_lines") - has_header.cast("long")).alias("n_rows"),
            )
        )

    def row_shapes(self) -> DataFrame:
        """Return `line_shapes`, excluding lines with more fields than the header."""
        return self.line_shapes().where(length("shape") <= col("width"))

    def rows(self) -> DataFrame:
        """Return the `data_lines` of readable files, excluding lines with extra fields."""
        return data_lines(self.landing, self.read_files("headers")).where(
            ~has_extra_fields()
        )


def classify_files(landing: Landing) -> DataFrame:
    """Return each listed file's feed, non-blank line count and state (read, unreadable or ignored)."""
    counts = (
        _drop_blank_lines(landing.lines).groupBy("file_path").agg(*_line_aggregates())
    )
    return _with_file_state(landing.files, counts).select(
        "file_path", "feed", "n_lines", "file_state"
    )


def scan_landing(
    landing: Landing, shape_fn: Callable[[Column, Column], Column] = rule_shape
) -> LandingScan:
    """Count each feed file's lines by shape. Only the aggregates are shuffled, not the raw lines."""
    lines = _drop_blank_lines(landing.feed_lines(*FEEDS))
    lines = lines.withColumn("shape", shape_fn(col("line"), col("feed")))
    first_line = F.min(struct("line_no", "line")).alias("first")
    shape_counts = checkpoint(
        lines.groupBy("file_path", "shape").agg(*_line_aggregates(), first_line)
    )

    file_stats = shape_counts.groupBy("file_path").agg(
        F.sum("n_lines").alias("n_lines"),
        F.min("damage").alias("damage"),
        F.min("first").alias("header"),
        max_by("shape", struct("n_lines", "first.line_no")).alias("common_shape"),
    )
    files = _with_file_state(landing.files, file_stats).where(isnotnull("feed"))
    files = files.select(
        "file_path",
        "feed",
        "file_state",
        "reason",
        split_fields(col("header.line")).alias("headers"),
        col("header.line_no").alias("header_line_no"),
        "common_shape",
    ).withColumn("width", size("headers"))
    return LandingScan(landing, Lookup.of(files, "file_path"), shape_counts)


def measure_files(landing: Landing) -> Lookup:
    """Return each readable file's `header_line_no`, `width` and `n_rows` in one comma-counting pass."""
    lines = _drop_blank_lines(landing.feed_lines(*FEEDS)).withColumn(
        "width", count_fields(col("line"))
    )
    widths = lines.groupBy("file_path", "width").agg(
        *_line_aggregates(), F.min("line_no").alias("line_no")
    )
    file_stats = widths.groupBy("file_path").agg(
        F.sum("n_lines").alias("n_lines"),
        F.min("damage").alias("damage"),
        F.min("line_no").alias("header_line_no"),
        min_by("width", "line_no").alias("width"),
        collect_list(struct("width", "n_lines")).alias("widths"),
    )
    valid_widths = F.filter("widths", lambda entry: entry.width <= col("width"))
    n_rows = aggregate(
        valid_widths, lit(-1).cast("long"), lambda acc, entry: acc + entry.n_lines
    )
    files = _with_file_state(landing.files, file_stats).where(
        col("file_state") == "read"
    )
    files = files.select("file_path", "header_line_no", "width", n_rows.alias("n_rows"))
    return Lookup.of(files, "file_path")


def data_lines(
    landing: Landing, files: Lookup, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Return the lines after each file's header, with `feed`, `fields` and the columns of `files`."""
    lines = _drop_blank_lines(landing.feed_lines(*feeds)).withColumn(
        "fields", split_fields(col("line"))
    )
    return files.join(lines).where(col("line_no") > col("header_line_no"))


def has_extra_fields() -> Column:
    """Return whether a `data_lines` row has more fields than its header."""
    return size("fields") > col("width")


def explode_cells(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode `LandingScan.rows` to one row per header position, padding short lines with nulls."""
    pairs = posexplode(arrays_zip("headers", "fields")).alias("index", "pair")
    return df.select("file_path", "line_no", "feed", pairs, *extra_columns).select(
        "file_path",
        "line_no",
        (col("index") + 1).alias("column_no"),
        "feed",
        col("pair.headers").alias("header"),
        nullify_markers(col("pair.fields")).alias("cell"),
        *extra_columns,
    )


def build_file_report(intake: LandingScan) -> DataFrame:
    """Return each feed file's state, failure reason, and counts of accepted, short and over-long lines."""
    width_diff = length("shape") - col("width")
    conditions = dict(
        zip(_LINE_COUNTS, (width_diff <= 0, width_diff < 0, width_diff > 0))
    )
    sums = (
        F.sum(when(condition, col("n_rows"))).alias(name)
        for name, condition in conditions.items()
    )
    counts = intake.line_shapes().groupBy("file_path").agg(*sums)
    files = intake.files.rows.select("file_path", "feed", "file_state", "reason")
    return files.join(counts, "file_path", "left").fillna(0)


def summarize_feeds(report: DataFrame) -> DataFrame:
    """Aggregate `build_file_report` output to one row per feed, with zeros for feeds without files."""
    totals = report.groupBy("feed").agg(
        count_if(col("file_state") == "read").alias("n_files"),
        count_if(col("file_state") == "unreadable").alias("n_unreadable"),
        *(F.sum(name).alias(name) for name in _LINE_COUNTS),
    )
    return reindex_by_values(totals, "feed", lit(list(FEEDS))).fillna(0)


def report_intake(intake: LandingScan, path: str) -> None:
    """Write the file report to `path` and log the read and skipped counts for each feed."""
    report = checkpoint(build_file_report(intake))
    write_csv(report.orderBy("file_path"), path)
    for summary in summarize_feeds(report).collect():
        log.log(
            (
                logging.WARNING
                if summary.n_unreadable or summary.n_too_long
                else logging.INFO
            ),
            "%(feed)s: read %(n_files)d files with %(n_rows)d rows; skipped %(n_unreadable)d "
            "unreadable files and %(n_too_long)d over-long lines (see %(path)s)",
            {**summary.asDict(), "path": path},
        )


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.where(~is_blank(col("line")))


def _line_aggregates() -> tuple[Column, Column]:
    error_code = when(~is_valid_utf8("line"), 1).when(has_open_quote(col("line")), 2)
    return count("*").alias("n_lines"), F.min(error_code).alias("damage")


def _with_file_state(files: DataFrame, file_stats: DataFrame) -> DataFrame:
    reason = coalesce(
        "read_error",
        when(col("n_lines") == 0, "empty"),
        elt("damage", lit("not UTF-8"), lit("unclosed quote")),
    )
    state = (
        when(isnull("feed"), "ignored")
        .when(isnull("reason"), "read")
        .otherwise("unreadable")
    )
    read_error = (
        col("read_error")
        if "read_error" in files.columns
        else lit(None).alias("read_error")
    )
    files = files.select(
        "file_path", infer_feed(col("file_path")).alias("feed"), read_error
    )
    files = files.join(file_stats, "file_path", "left").fillna({"n_lines": 0})
    return files.withColumn("reason", reason).withColumn("file_state", state)
