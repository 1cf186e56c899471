"""The merged invoices and clients that every report is computed from."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from ledgerflow.functions.dates import month_of
from ledgerflow.operators.joins import Lookup
from ledgerflow.operators.merge import merge_records
from ledgerflow.policy import Period
from ledgerflow.schema import CLIENT_FIELDS, INVOICE_FIELDS, MODEL_COLUMNS


def merge_clients(
    records: DataFrame, order: Column | str = "record_id", *extra_aggs: Column
) -> DataFrame:
    """Merge records into one row per client, taking the first non-null value of each field.

    Records with a null id are dropped.
    """
    records_with_id = records.where(isnotnull("client_id"))
    return merge_records(
        records_with_id, "client_id", CLIENT_FIELDS, order, *extra_aggs
    )


def merge_invoices(
    records: DataFrame, order: Column | str = "record_id", *extra_aggs: Column
) -> DataFrame:
    """Merge records into one row per invoice, taking the first non-null value of each field.

    Amounts follow the same rule and are never summed. All records with a null id merge into one row.
    """
    return merge_records(records, "invoice_id", INVOICE_FIELDS, order, *extra_aggs)


@dataclass(frozen=True)
class Ledger:
    """Deduplicated `invoices` and `clients`, each with one row per id.

    Reports aggregate invoices by client before joining to clients. This avoids join skew: both
    sides have one row per client, regardless of how many invoices the largest client has.
    """

    invoices: DataFrame
    clients: DataFrame

    @classmethod
    def from_records(
        cls, invoices: DataFrame, clients: DataFrame, order: Column | str = "record_id"
    ) -> Ledger:
        return cls(merge_invoices(invoices, order), merge_clients(clients, order))

    @classmethod
    def from_model(cls, model: DataFrame) -> Ledger:
        """Build a ledger from a stored `model`, for reports that need only the client's id and name."""
        return cls(
            model.drop("client_name"),
            model.select("client_id", "client_name").distinct(),
        )

    def enriched(self, *attributes: str) -> DataFrame:
        """Left join the given client attributes onto the invoices, with nulls where no client matches.

        Client columns whose names collide with invoice columns get the suffix `_client`.
        """
        client_cols = (
            col(name).alias(f"{name}_client" if name in self.invoices.columns else name)
            for name in attributes
        )
        client_lookup = Lookup.of(
            self.clients.select("client_id", *client_cols), "client_id"
        )
        return client_lookup.join(self.invoices, "left")

    def model(self) -> DataFrame:
        """Return all invoices enriched with the client name."""
        return self.enriched("client_name").select(*MODEL_COLUMNS)

    def named_clients(self) -> DataFrame:
        return self.clients.select("client_id", "client_name").where(
            isnotnull("client_name")
        )

    def per_client(
        self, *aggregates: Column, by: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Aggregate invoices by client and `by`, keeping only named clients with invoices."""
        totals = self.invoices.groupBy("client_id", *by).agg(*aggregates)
        return self.named_clients().join(totals, "client_id")

    def during(self, period: Period) -> Ledger:
        """Return a ledger filtered to invoices dated within the period."""
        return Ledger(self.invoices.where(period.contains("start_date")), self.clients)

    def monthly_sums(self, period: Period) -> DataFrame:
        """Sum invoices by client, shipment type and month, grouping dates outside the period together.

        Used as a ledger's `invoices`, this much smaller table gives the same rankings, growth and
        savings, so a job with many reports scans the full invoice table only once.
        """
        month = when(period.contains("start_date"), month_of("start_date")).alias(
            "month"
        )
        grouped = self.invoices.groupBy("client_id", "shipment_type", month)
        totals = grouped.agg(
            F.min("start_date").alias("start_date"), F.sum("total").alias("total")
        )
        return totals.drop("month")
