"""Read a landing folder as two DataFrames: file metadata and numbered lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    when,
)

from ledgerflow.operators.frames import ensure_min_partitions
from ledgerflow.operators.joins import Lookup
from ledgerflow.schema import FEEDS
from ledgerflow.sources.files import list_files, read_ranges
from ledgerflow.sources.line_breaks import join_quoted_lines
from ledgerflow.sources.tables import read_table
from ledgerflow.storage.scratch import checkpoint, stage


@dataclass(frozen=True)
class Landing:
    """The contents of a landing folder.

    `files` has `file_path` (relative to the folder), `arrived_at` and an optional `read_error`.
    `lines` has `file_path`, `line_no` and `line`; lines whose file is not in `files` are ignored.
    If `lines` is stored with a `feed` column, a scan for one feed can skip the other feed's data.
    """

    files: DataFrame
    lines: DataFrame

    def where(self, condition: Column) -> Landing:
        """Filter the landing to the files that match `condition`."""
        return Landing(self.files.where(condition), self.lines)

    def feed_lines(self, *feeds: str) -> DataFrame:
        """Return the lines of the given feeds, with a `feed` column."""
        feed = (
            col("feed")
            if "feed" in self.lines.columns
            else infer_feed(col("file_path"))
        )
        return self.lines.withColumn("feed", feed).where(col("feed").isin(*feeds))

    def of_feeds(self, *feeds: str) -> Landing:
        """Filter the landing to the files of the given feeds."""
        in_feeds = infer_feed(col("file_path")).isin(*feeds)
        return Landing(self.files.where(in_feeds), self.lines.where(in_feeds))

    def whole_records(self, scratch: str | None = None) -> Landing:
        """Return a landing of the feeds' lines, with each multiline quoted record merged into one row."""
        return Landing(self.files, join_quoted_lines(self.feed_lines(*FEEDS), scratch))


def infer_feed(file_path: Column) -> Column:
    """Infer the feed from a file name. Return null for unrecognized names and files in subfolders."""
    is_candidate = file_path.contains(".csv") & ~file_path.contains("/")
    feed_matches = (when(file_path.contains(f"{feed}_"), feed) for feed in FEEDS)
    return when(is_candidate, coalesce(*feed_matches))


def read_archive(spark: SparkSession, data_dir: str, name: str = "landing") -> Landing:
    """Read a folder archived as the `<name>_files` and `<name>_lines` tables, without merging lines."""
    lines = ensure_min_partitions(read_table(spark, data_dir, f"{name}_lines"))
    return Landing(read_table(spark, data_dir, f"{name}_files"), lines)


def read_folder(spark: SparkSession, folder: str) -> Landing:
    """List a folder non-recursively and read complete CSV records from its feed files."""
    return read_files(list_files(spark, folder), folder)


def read_files(listing: DataFrame, folder: str, scratch: str | None = None) -> Landing:
    """Read complete CSV records from the feed files in `listing`.

    All files are read in one splittable pass, regardless of their headers. The lines are staged, so
    later passes see the same text and line numbers even if the folder changes.
    """
    listing = checkpoint(listing)
    feed = infer_feed(col("file_path"))
    raw_lines = stage(
        read_ranges(listing.where(feed.isNotNull()), folder).withColumn("feed", feed),
        scratch,
    )
    errors = raw_lines.where(isnotnull("read_error")).select("file_path", "read_error")
    files = listing.drop("n_bytes").join(errors, "file_path", "left")
    records = (
        Landing(files, _add_line_numbers(raw_lines.where(isnull("read_error"))))
        .whole_records(scratch)
        .lines
    )

    # Strip trailing CRs only after merging multiline records, so that CRs inside quotes are preserved.
    line = col("line")
    line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return Landing(files, records.withColumn("line", line))


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Convert per-range line numbers to per-file numbers. Only per-range line counts are shuffled."""
    line_no = col("line_in_range")
    if not lines.where(col("start") > 0).isEmpty():
        range_counts = lines.groupBy("file_path", "start").count()
        offset = F.sum("count").over(
            Window.partitionBy("file_path").orderBy("start")
        ) - col("count")
        offsets = range_counts.select(
            "file_path", "start", offset.alias("lines_before")
        ).where("lines_before > 0")
        lines = Lookup.of(offsets, "file_path", "start").join(lines, "left")
        line_no += coalesce("lines_before", lit(0))
    return lines.select("file_path", line_no.alias("line_no"), "line", "feed")
