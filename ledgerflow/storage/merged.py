"""A persisted table of merged records that supports out-of-order upserts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, first, isnull, lit, struct, when

from ledgerflow.operators.frames import union_all
from ledgerflow.operators.joins import Lookup
from ledgerflow.operators.merge import merge_with_origins, origin, add_origin_columns
from ledgerflow.schema import ddl
from ledgerflow.storage.versioned import VersionedTable


class MergedTable:
    """Stores each value with its origin, so a late-arriving record with higher precedence can replace it.

    Earlier records therefore never need to be re-read, and merging field values is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        fields: Sequence[str],
        order_type: str = "bigint",
        extra_columns: Mapping[str, str] | None = None,
    ):
        self.key, self.fields = key, fields
        column_types = {origin(field): order_type for field in fields} | dict(
            extra_columns or {}
        )
        schema = ", ".join(
            [
                ddl(key, *fields),
                *(f"{name} {data_type}" for name, data_type in column_types.items()),
            ]
        )
        self.table = VersionedTable(spark, path, schema, [key])

    def merge(
        self,
        version: int,
        records: DataFrame,
        order: Column | str = "record_id",
        **metrics: tuple[Column, Callable[[Column, Column], Column]],
    ) -> DataFrame:
        """Return the rows to commit as `version`, one per key in `records`. Reads `records` twice.

        `metrics` maps each extra column to an aggregate over the key's new records and a function
        that combines the result with the stored value when both are non-null. The `before` column is
        a struct of the previously stored fields and metrics, or null for a new key.
        """
        metric_aggs = (
            aggregate.alias(name) for name, (aggregate, _) in metrics.items()
        )
        updates = add_origin_columns(records, self.fields, order)
        before = struct(*self.fields, *metrics)
        if self.table.latest(before=version) is None:
            merged = merge_with_origins(updates, self.key, self.fields, *metric_aggs)
            return merged.withColumn("before", when(lit(False), before))

        def merge_metric(
            name: str, combine: Callable[[Column, Column], Column]
        ) -> Column:
            new, old = col(name), col("before")[name]
            return coalesce(combine(new, old), new, old)

        # Merge updates and existing rows in a single aggregation, so their values are shuffled only once.
        keys = Lookup.of(records.select(self.key).distinct(), self.key)
        existing = self.table.read(before=version, only=keys)
        existing = existing.select(
            self.key, *self.fields, *map(origin, self.fields), before.alias("before")
        )
        before_agg = first("before", ignorenulls=True).alias("before")
        merged = merge_with_origins(
            union_all([existing, updates]),
            self.key,
            self.fields,
            *metric_aggs,
            before_agg,
        )
        return merged.withColumns(
            {
                name: merge_metric(name, combine)
                for name, (_, combine) in metrics.items()
            }
        )

    def is_changed(self, *metrics: str) -> Column:
        """Return whether a `merge` row is new, or differs from `before` in a field or the given metrics."""
        compare_columns = [*self.fields, *metrics]
        previous = struct(*(f"before.{name}" for name in compare_columns))
        return isnull("before") | (previous != struct(*compare_columns))
