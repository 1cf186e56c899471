"""Infer the role of each column in each file from its values.

Columns are evaluated left to right, each on the rows that pass the preceding id and name filters.
Although this looks sequential, one aggregation can evaluate all columns of all files once the row
filters are known. The first pass assumes the filters implied by a file's most common row shape, and
each later pass uses the filters found by the previous one. A file has converged when its inferred
filters equal the assumed ones. Every pass resolves at least one more column; a clean file needs one
pass and a borderline file two or three. The passes read the small row-shape table, not the raw lines.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    inline,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from ledgerflow.ingest.intake import LandingScan
from ledgerflow.ingest.rules import (
    ID_RULES,
    ROW_FILTER_RULES,
    lookup_by_feed,
    get_rule_by_letter,
)
from ledgerflow.operators.frames import union_all
from ledgerflow.operators.joins import Lookup
from ledgerflow.schema import STANDARD_COLUMNS
from ledgerflow.storage.scratch import checkpoint


def infer_layouts(intake: LandingScan) -> Lookup:
    """Infer the layout of every file read. Each has `feed`, `headers`, `width`, `header_line_no`, and:

    - `fired` and `roles`: for each column, its matched rule and the standard column that it maps
      to, either of which may be null;
    - `counts`: for each column, `n_tested` and `n_passed`;
    - `screens`: the `column_no` and `rule` of each row filter. Rows that fail one are dropped.
    """
    cells_df = _explode_shapes(intake.row_shapes())
    common_rules = transform(
        split("common_shape", ""), lambda letter: get_rule_by_letter(letter)["name"]
    )
    initial_filters = _build_row_filters(_resolve_matched_rules(common_rules)).alias(
        "screens"
    )
    files = intake.read_files("feed", "headers", initial_filters)
    # The first pass has a row for every file, so its measured size is an upper bound for later passes.
    first_pass = Lookup.of(_evaluate_layouts(cells_df, files), "file_path")
    pass_results = [first_pass.rows]
    while not (
        pending_df := pass_results[-1]
        .where("NOT is_settled")
        .select(*files.rows.columns)
    ).isEmpty():
        pass_results.append(
            checkpoint(
                _evaluate_layouts(cells_df, replace(first_pass, rows=pending_df))
            )
        )
    converged_df = union_all(
        layouts_df.where("is_settled") for layouts_df in pass_results
    )
    return replace(first_pass, rows=_with_roles(converged_df.drop("is_settled")))


def explode_column_roles(layouts: Lookup) -> DataFrame:
    """Explode the layouts into one row per file and column."""
    columns = inline(arrays_zip("headers", "fired", "counts", "roles"))
    n_failed = col("counts.n_tested") - col("counts.n_passed")
    return layouts.rows.select("file_path", columns).select(
        "file_path",
        "counts.column_no",
        col("headers").alias("header"),
        "fired",
        "counts.n_tested",
        when(col("fired").isin(*ROW_FILTER_RULES), n_failed)
        .otherwise(0)
        .alias("n_dropped"),
        col("roles").alias("column_role"),
    )


def _explode_shapes(shapes_df: DataFrame) -> DataFrame:
    """Explode into one row per shape and column, with the shape's `letter` at that position."""
    cells_df = shapes_df.withColumn("column_no", explode(sequence(lit(1), "width")))
    return cells_df.withColumn("letter", _letter_at(col("column_no"))).drop("feed")


def _evaluate_layouts(cells_df: DataFrame, files: Lookup) -> DataFrame:
    """Run one inference pass over `files`, assuming that their row filters (`screens`) are correct."""
    layouts_df = files.join(
        _aggregate_column_stats(files.select("screens").join(cells_df))
    )
    layouts_df = layouts_df.withColumn(
        "fired", _resolve_matched_rules(col("counts.rule"))
    ).withColumnRenamed("screens", "assumed")
    layouts_df = layouts_df.withColumn("screens", _build_row_filters(col("fired")))
    return layouts_df.withColumn("is_settled", col("screens") == col("assumed")).drop(
        "assumed"
    )


def _aggregate_column_stats(cells_df: DataFrame) -> DataFrame:
    """Collect each column's tested and passed row counts and its matched rule into one array per file."""

    def fails_earlier_filter(row_filter: Column) -> Column:
        matches_rule = get_rule_by_letter(_letter_at(row_filter.column_no))[
            "name"
        ].eqNullSafe(row_filter.rule)
        return (row_filter.column_no < col("column_no")) & ~matches_rule

    n_remaining = when(exists("screens", fails_earlier_filter), 0).otherwise(
        col("n_rows")
    )
    letter_counts_df = cells_df.groupBy("file_path", "column_no", "letter").agg(
        F.sum(n_remaining).alias("n")
    )

    # Each file now has at most one row per column and rule, so it fits in a single partition.
    column_window = Window.partitionBy("file_path", "column_no")
    letter_counts_df = letter_counts_df.repartition("file_path").withColumn(
        "n_tested", F.sum("n").over(column_window)
    )
    rule = get_rule_by_letter(col("letter"))
    exceeds_threshold = col("n") * 100 > col("n_tested") * rule["percent"]
    column_stats_df = letter_counts_df.groupBy(
        "file_path", "column_no", "n_tested"
    ).agg(
        F.max(when(exceeds_threshold, rule["name"])).alias("rule"),
        F.max(when(exceeds_threshold, col("n"))).alias("n_passed"),
    )
    stats_struct = struct("column_no", "n_tested", "rule", "n_passed")
    return column_stats_df.groupBy("file_path").agg(
        sort_array(collect_list(stats_struct)).alias("counts")
    )


def _letter_at(column_no: Column) -> Column:
    return substr("shape", column_no, lit(1))


def _resolve_column_name(fired: Column, header: Column) -> Column:
    """Return the matched rule's name, falling back to the original header."""
    return coalesce(fired, header)


def _resolve_matched_rules(candidate_rules: Column) -> Column:
    """Return each column's matched rule, or null for an id rule whose name is already in use."""

    def append_rule(fired: Column, rule: Column) -> Column:
        current_names = zip_with(fired, "headers", _resolve_column_name)
        has_name_conflict = rule.isin(*ID_RULES) & array_contains(current_names, rule)
        return concat(fired, array(when(~has_name_conflict, rule)))

    return aggregate(candidate_rules, array().cast("array<string>"), append_rule)


def _build_row_filters(fired: Column) -> Column:
    column_rules = transform(
        fired,
        lambda rule, index: struct((index + 1).alias("column_no"), rule.alias("rule")),
    )
    return F.filter(column_rules, lambda column: column.rule.isin(*ROW_FILTER_RULES))


def _with_roles(layouts_df: DataFrame) -> DataFrame:
    """Add `roles`, assigning each standard name to its leftmost column and preferring header matches."""
    standard_columns = lookup_by_feed(col("feed"), STANDARD_COLUMNS)
    unchanged_names = zip_with(
        "names", "headers", lambda name, header: when(name == header, name)
    )

    def resolve_role(name: Column, index: Column) -> Column:
        header_position = array_position(unchanged_names, name)
        selected_position = when(header_position > 0, header_position).otherwise(
            array_position("names", name)
        )
        return when(
            array_contains(standard_columns, name) & (selected_position == index + 1),
            name,
        )

    named_df = layouts_df.withColumn(
        "names", zip_with("fired", "headers", _resolve_column_name)
    )
    return named_df.withColumn("roles", transform("names", resolve_role)).drop("names")
