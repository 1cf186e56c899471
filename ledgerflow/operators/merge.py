"""Merge duplicate, partial and conflicting records into one row per key.

All merges are plain aggregations. Partial aggregation reduces each key to one row per task before
the shuffle, so a hot key, such as a placeholder id on a third of all records, causes no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, max_by, min_by, struct, when

from ledgerflow.functions.columns import as_column


def first_non_null(field: str, order_by: Column | str) -> Column:
    """Return an aggregate for the field's non-null value with the lowest `order_by`."""
    return min_by(field, _order_if_not_null(field, order_by))


def last_value(field: str, order_by: Column | str) -> Column:
    """Return an aggregate for the field's non-null value with the highest `order_by`."""
    return max_by(field, _order_if_not_null(field, order_by))


def merge_records(
    df: DataFrame,
    key: str,
    fields: Sequence[str],
    order_by: Column | str,
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per key with the first non-null value of each field. Null keys form one group.

    `order_by` must be non-null and unique within a key. `extra_aggs` are additional aggregates to compute.
    """
    field_aggs = (first_non_null(field, order_by).alias(field) for field in fields)
    return df.groupBy(key).agg(*field_aggs, *extra_aggs)


def keep_first_row(
    df: DataFrame, key: str, order_by: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Deduplicate by key, keeping the whole record with the lowest `order_by`, including its nulls."""
    record = struct(*(column for column in df.columns if column != key))
    first_rows = df.groupBy(key).agg(
        min_by(record, order_by).alias("_record"), *extra_aggs
    )
    return first_rows.select(key, "_record.*", *first_rows.columns[2:])


def origin(field: str) -> str:
    """Return the name of a field's origin column, which holds the `order_by` value of its source record."""
    return f"{field}_origin"


def add_origin_columns(
    df: DataFrame, fields: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Add an origin column for each field, as required by `merge_with_origins`."""
    return df.withColumns(
        {origin(field): _order_if_not_null(field, order_by) for field in fields}
    )


def merge_with_origins(
    df: DataFrame, key: str, fields: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge like `merge_records`, ordering by the origin columns and keeping them in the result.

    The merge is associative and commutative: the result can be merged with more rows in any order
    or grouping, and always equals the result of merging all records at once.
    """
    return df.groupBy(key).agg(
        *(min_by(field, origin(field)).alias(field) for field in fields),
        *(F.min(origin(field)).alias(origin(field)) for field in fields),
        *extra_aggs,
    )


def _order_if_not_null(field: str, order_by: Column | str) -> Column:
    return when(isnotnull(field), as_column(order_by))
