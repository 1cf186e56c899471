"""Reassemble CSV records that contain line breaks inside a quoted field."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    every,
    least,
    sort_array,
    struct,
    when,
)

from ledgerflow.functions.csv_fields import (
    closes_quoted_field,
    has_open_quote,
    opens_quoted_field,
)
from ledgerflow.operators.joins import Lookup
from ledgerflow.operators.ordered import RunningSum, add_window_measures
from ledgerflow.storage.scratch import stage


def join_quoted_lines(lines: DataFrame, scratch: str | None = None) -> DataFrame:
    """Merge each multiline record into one LF-joined row that keeps its first line number.

    Within a file, lines with an odd number of quotes must alternately open and close a field,
    however far apart they are. Other files are malformed and left unchanged, so that they are
    reported as unreadable. Only files with multiline records are sorted, in evenly sized partitions,
    so they remain splittable, unlike with Spark's `multiLine` reader.
    """
    line = col("line")
    odd_quote_lines = lines.where(line.contains('"') & has_open_quote(line))
    expected_pairs = count("*") / 2
    n_pairs = least(
        count_if(opens_quoted_field(line)), count_if(closes_quoted_field(line))
    )
    may_pair_up = (expected_pairs % 1 == 0) & (n_pairs >= expected_pairs)
    candidate_files = (
        odd_quote_lines.groupBy("file_path")
        .agg(may_pair_up.alias("may_pair_up"))
        .where("may_pair_up")
    )
    if candidate_files.isEmpty():
        return lines

    df = Lookup.of(candidate_files.select("file_path"), "file_path").join(lines, "semi")
    df = df.withColumn("is_odd", has_open_quote(line))
    df = add_window_measures(
        df, ["file_path"], ["line_no"], n_odd=RunningSum(col("is_odd").cast("int"))
    )
    df = stage(df.withColumn("ends_inside", col("n_odd") % 2 == 1), scratch)
    is_valid = when(col("ends_inside"), opens_quoted_field(line)).otherwise(
        closes_quoted_field(line)
    )
    valid_files = (
        df.where("is_odd")
        .groupBy("file_path")
        .agg(every(is_valid).alias("fits"))
        .where("fits")
    )
    valid_files = Lookup.of(valid_files.select("file_path"), "file_path")

    df = valid_files.join(df, "semi")
    is_multiline = col("is_odd") | col("ends_inside")
    group_columns = [
        column for column in lines.columns if column not in ("line_no", "line")
    ]
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))
    records = df.where(is_multiline).groupBy(*group_columns, ceil(col("n_odd") / 2))
    records = records.agg(
        F.min("line_no").alias("line_no"),
        array_join(sorted_lines.line, "\n").alias("line"),
    )
    reassembled = stage(
        df.where(~is_multiline)
        .select(lines.columns)
        .union(records.select(lines.columns)),
        scratch,
    )
    return valid_files.join(lines, "anti").union(reassembled)
