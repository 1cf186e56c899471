"""Row numbers, running sums and previous values over groups of any size.

A window function processes each group in a single task, which fails for a global client ranking
or for the statement of a skewed client with a third of all invoices. `add_window_measures` range
partitions the rows evenly, applies the window within each partition, and corrects groups that span
a partition boundary using partial aggregates from their other partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lit,
    spark_partition_id,
    struct,
)

from ledgerflow.operators.joins import join_on
from ledgerflow.operators.merge import last_value
from ledgerflow.storage.scratch import stage

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class WindowMeasure(Protocol):
    """A window function split into three steps so it can be computed per range partition."""

    def summarize(self, order: Column) -> Column:
        """Return the partial aggregate of a group's rows within one partition."""

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Combine the group's partial aggregates into the carry-over value for a partition."""

    def finish(self, carry_value: Column, rows: WindowSpec) -> Column:
        """Return the final value for a row. `carry_value` is null if nothing carries over."""


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum up to and including the current row, treating nulls as 0."""

    value: Column | str

    def summarize(self, order: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(summary_window.rowsBetween(*_PRECEDING_FRAME))

    def finish(self, carry_value: Column, rows: WindowSpec) -> Column:
        local_sum = F.sum(self.value).over(rows.rowsBetween(*_CUMULATIVE_FRAME))
        return coalesce(carry_value, lit(0)) + coalesce(local_sum, lit(0))


@dataclass(frozen=True)
class GroupSum:
    """Sum over all rows in the current row's group."""

    value: Column | str

    def summarize(self, order: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(summary_window.rowsBetween(*_UNBOUNDED_FRAME))

    def finish(self, carry_value: Column, rows: WindowSpec) -> Column:
        return coalesce(
            carry_value, F.sum(self.value).over(rows.rowsBetween(*_UNBOUNDED_FRAME))
        )


@dataclass(frozen=True)
class PreviousNonNull:
    """Last non-null value of the column before the current row."""

    column: str

    def summarize(self, order: Column) -> Column:
        return last_value(self.column, order)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return last(summary, ignorenulls=True).over(
            summary_window.rowsBetween(*_PRECEDING_FRAME)
        )

    def finish(self, carry_value: Column, rows: WindowSpec) -> Column:
        local_value = last(self.column, ignorenulls=True).over(
            rows.rowsBetween(*_PRECEDING_FRAME)
        )
        return coalesce(local_value, carry_value)


def position() -> WindowMeasure:
    """Return a measure for the 1-based row number within each group, as a long."""
    return RunningSum(lit(1))


def group_size() -> WindowMeasure:
    return GroupSum(lit(1))


def add_window_measures(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed within each `by` group, or globally if `by` is empty.

    `order` is ascending and must be unique within a group; negate a numeric column to sort descending.
    """
    partitioned = rows.repartitionByRange(*by, *order).withColumn(
        "_slice", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize the partitions before reading them more than once.
    partitioned = stage(partitioned.withColumn("_all", lit(True)))
    partitioned = partitioned.withColumn("_group", struct("_all", *by))

    carry_df = broadcast(
        _compute_slice_carry(partitioned, by, struct(*order), measures)
    )
    local_window = Window.partitionBy("_slice", *by).orderBy(*order)
    measure_cols = (
        measure.finish(col(f"_carried_{name}"), local_window).alias(name)
        for name, measure in measures.items()
    )
    return join_on(partitioned, carry_df, ["_slice", "_group"], "left").select(
        *rows.columns, *measure_cols
    )


def _compute_slice_carry(
    partitioned: DataFrame,
    by: Sequence[str],
    order: Column,
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Compute carry-over values for groups that may span partitions, at most two rows per partition."""
    if by:
        # A group can span a boundary only if it sorts first in the partition after that boundary.
        first_groups = (
            partitioned.groupBy("_slice")
            .agg(F.min("_group").alias("_group"))
            .select("_group")
        )
        partitioned = join_on(partitioned, broadcast(first_groups), ["_group"], "semi")
    summaries = partitioned.groupBy("_slice", "_group").agg(
        *(measure.summarize(order).alias(name) for name, measure in measures.items())
    )
    summary_window = Window.partitionBy("_group").orderBy("_slice")
    carry_cols = (
        measure.carry(col(name), summary_window).alias(f"_carried_{name}")
        for name, measure in measures.items()
    )
    return summaries.select("_slice", "_group", *carry_cols)
