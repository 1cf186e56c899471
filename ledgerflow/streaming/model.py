"""Incrementally maintain the billing model by joining the invoice and client streams."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnotnull, least, lit

from ledgerflow.operators.frames import union_all
from ledgerflow.operators.joins import Lookup
from ledgerflow.schema import MODEL_COLUMNS
from ledgerflow.storage.merged import MergedTable
from ledgerflow.storage.scratch import checkpoint
from ledgerflow.storage.versioned import VersionedTable
from ledgerflow.streaming.base import StreamJob

_INVOICE_FIELDS = ("client_id", "start_date", "total", "shipment_type")
_CLIENT_DERIVED_FIELDS = {"client_name": "string", "waited": "boolean"}
_FIRST_RECEIVED = {"first_received": "timestamp"}


class BillingModel(StreamJob):
    """Upserts invoice and client records and joins them, no matter how late a client arrives.

    Each batch rewrites the invoices it contains records for, plus those whose client changed.
    `waited` indicates whether an invoice was received before its client.
    """

    @cached_property
    def _clients(self) -> MergedTable:
        path = f"{self.folder}/clients"
        return MergedTable(
            self.spark,
            path,
            "client_id",
            ["client_name"],
            extra_columns=_FIRST_RECEIVED,
        )

    @cached_property
    def _model(self) -> MergedTable:
        path = f"{self.folder}/model"
        extra_columns = _FIRST_RECEIVED | _CLIENT_DERIVED_FIELDS
        return MergedTable(
            self.spark, path, "invoice_id", _INVOICE_FIELDS, extra_columns=extra_columns
        )

    @cached_property
    def _billed(self) -> VersionedTable:
        """Index of all invoices ever assigned to each client, to avoid a full scan of the model."""
        return self.table(
            "billed", "client_id string, invoice_id string", lookup_by=["client_id"]
        )

    def source(self) -> DataFrame:
        def read_tagged_stream(table_name: str, *columns: str) -> DataFrame:
            is_client = lit(table_name == "client_records").alias("is_client")
            return self.records(table_name).select(
                is_client, "record_id", "received_at", *columns
            )

        invoices = read_tagged_stream("invoice_records", "invoice_id", *_INVOICE_FIELDS)
        return union_all(
            [invoices, read_tagged_stream("client_records", "client_id", "client_name")]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        first_received = (F.min("received_at"), least)
        records = batch_df.where(col("is_client") & isnotnull("client_id"))
        merged_clients = self._clients.merge(
            batch_id, records, first_received=first_received
        )
        merged_clients = self._clients.table.commit(batch_id, merged_clients)

        # An ID-only record changes no values but forces its invoice to be rewritten.
        changed_ids = merged_clients.where(
            self._clients.is_changed("first_received")
        ).select("client_id")
        affected_invoices = self._billed.read(
            before=batch_id, only=Lookup.of_stored(changed_ids, "client_id")
        )
        records = union_all(
            [batch_df.where(~col("is_client")), affected_invoices.select("invoice_id")]
        )
        invoices = checkpoint(
            self._model.merge(batch_id, records, first_received=first_received)
        )
        newly_assigned = invoices.where(
            isnotnull("client_id") & ~equal_null("client_id", "before.client_id")
        )
        self._billed.commit(batch_id, newly_assigned.select("client_id", "invoice_id"))

        client_ids = Lookup.of(invoices.select("client_id").distinct(), "client_id")
        clients = self._clients.table.read(before=batch_id + 1, only=client_ids).select(
            "client_id", "client_name", col("first_received").alias("client_received")
        )
        enriched = Lookup.of(clients, "client_id").join(invoices, "left")
        enriched = enriched.withColumn(
            "waited", col("client_received") > col("first_received")
        )
        self._model.table.commit(batch_id, enriched.drop("before", "client_received"))

    def result(self) -> DataFrame:
        return self._model.table.read().select(*MODEL_COLUMNS, "waited")
