"""Incrementally aggregate monthly revenue, accounting for invoice corrections."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, stack, struct

from ledgerflow.functions.dates import month_of, year_month
from ledgerflow.functions.money import money_sum, to_wide_decimal
from ledgerflow.storage.merged import MergedTable
from ledgerflow.storage.versioned import VersionedTable
from ledgerflow.streaming.base import StreamJob

_FIELDS = ("start_date", "shipment_type", "total")
_KEYS = ("year_month", "shipment_type")


class MonthlyRevenue(StreamJob):
    """Maintains counts and totals of merged invoices by month and shipment type.

    When a record changes an invoice, the old values are retracted and the new values are added.
    The summary is updated from these deltas and is never recomputed from all invoices.
    """

    @cached_property
    def _invoices(self) -> MergedTable:
        return MergedTable(self.spark, f"{self.folder}/invoices", "invoice_id", _FIELDS)

    @cached_property
    def _summary(self) -> VersionedTable:
        schema = (
            "year_month string, shipment_type string, n_invoices bigint, total decimal(38,2), "
            f"discounted_total decimal(38,{self.policy.discounted.scale})"
        )
        return self.table("summary", schema, _KEYS)

    def source(self) -> DataFrame:
        return self.records("invoice_records").select(
            "record_id", "invoice_id", *_FIELDS
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        merged = self._invoices.table.commit(
            batch_id, self._invoices.merge(batch_id, batch_df)
        )
        signed_rows = stack(lit(2), lit(-1), "before", lit(1), struct(*_FIELDS))
        changelog = merged.where(self._invoices.is_changed()).select(
            signed_rows.alias("sign", "row")
        )
        deltas = (
            changelog.where(isnotnull("row"))
            .groupBy(month_of("row.start_date").alias("month"), "row.shipment_type")
            .agg(
                F.sum("sign").alias("n_invoices"),
                money_sum(col("sign") * col("row.total")).alias("total"),
            )
            .withColumn("year_month", year_month("month"))
        )
        summary = (
            self._summary.read(before=batch_id)
            .unionByName(deltas, allowMissingColumns=True)
            .groupBy(*_KEYS)
            .agg(
                F.sum("n_invoices").alias("n_invoices"),
                money_sum("total").alias("total"),
            )
        )
        discounted = to_wide_decimal(
            self.policy.discounted.price(), self.policy.discounted.scale
        )
        self._summary.commit(
            batch_id, summary.withColumn("discounted_total", discounted)
        )

    def result(self) -> DataFrame:
        return self._summary.read().where(col("n_invoices") > 0)
