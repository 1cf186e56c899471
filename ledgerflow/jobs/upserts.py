"""Incrementally upsert batches into the stored client and invoice tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from ledgerflow.ingest.exports import filter_valid_clients
from ledgerflow.operators.frames import fingerprint_tables
from ledgerflow.operators.joins import Lookup
from ledgerflow.plans.ledger import merge_clients
from ledgerflow.schema import (
    CLIENT_COLUMNS,
    CLIENT_FIELDS,
    INVOICE_COLUMNS,
    INVOICE_FIELDS,
    ddl,
)
from ledgerflow.storage.merged import MergedTable
from ledgerflow.storage.versioned import VersionedTable


class InvoiceStore:
    """An incrementally merged invoice table, equivalent to a full merge of all records loaded so far."""

    def __init__(self, spark: SparkSession, path: str):
        audit_columns = {"inserted_load": "int", "changed_load": "int"}
        self._invoices = MergedTable(
            spark, path, "invoice_id", INVOICE_FIELDS, extra_columns=audit_columns
        )

    def apply(self, *batches: DataFrame) -> None:
        """Upsert batches of invoice records in order, each as the next version (numbered from 1).

        When the most recently applied batches are retried, those already committed are skipped.
        """
        table = self._invoices.table
        idempotency_key = fingerprint_tables(*batches)
        for version, records in enumerate(
            batches, start=table.first_version_for(idempotency_key)
        ):
            if not table.has(version):
                table.commit(version, self._merged(version, records), idempotency_key)

    def read(self) -> DataFrame:
        """Return the invoices with the versions in which each was inserted and last changed."""
        return self._invoices.table.read().select(
            *INVOICE_COLUMNS, "inserted_load", "changed_load"
        )

    def _merged(self, version: int, records: DataFrame) -> DataFrame:
        min_version = (F.min(lit(version)), least)
        merged = self._invoices.merge(
            version, records, inserted_load=min_version, changed_load=min_version
        )
        changed_load = when(self._invoices.is_changed(), version).otherwise(
            col("changed_load")
        )
        return merged.withColumn("changed_load", changed_load).drop("before")


class ClientStore:
    """The client table. Upserts insert new clients and fill nulls, but never overwrite a value."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{ddl(*CLIENT_COLUMNS)}, load int, outcome string"
        self._table = VersionedTable(spark, path, schema, ["client_id"])

    def apply(self, *batches: DataFrame) -> None:
        """Upsert batches of one row per client, with the versioning and retries of `InvoiceStore.apply`."""
        idempotency_key = fingerprint_tables(*batches)
        for version, clients in enumerate(
            batches, start=self._table.first_version_for(idempotency_key)
        ):
            if not self._table.has(version):
                self._table.commit(
                    version, self._gains(version, clients), idempotency_key
                )

    def read(self) -> DataFrame:
        """Return the clients with their outcome in the latest batch: inserted, filled or unchanged."""
        outcome = when(col("load") == self._table.latest(), col("outcome"))
        return self._table.read().select(
            *CLIENT_COLUMNS, outcome.otherwise("unchanged").alias("outcome")
        )

    def _gains(self, version: int, clients: DataFrame) -> DataFrame:
        """Return the clients that are new or have a null field filled by this batch."""
        incoming = Lookup.of(clients.select(*CLIENT_COLUMNS), "client_id")
        stored = self._table.read(before=version, only=incoming)
        stored = stored.select("client_id", struct(*CLIENT_FIELDS).alias("stored"))
        merged = incoming.rows.join(stored, "client_id", "left").withColumns(
            {field: coalesce(f"stored.{field}", field) for field in CLIENT_FIELDS}
        )
        outcome = when(isnull("stored"), "inserted").when(
            col("stored") != struct(*CLIENT_FIELDS), "filled"
        )
        merged = merged.select(
            *CLIENT_COLUMNS, lit(version).alias("load"), outcome.alias("outcome")
        )
        return merged.where(isnotnull("outcome"))


def prepare_client_export(export: DataFrame) -> DataFrame:
    """Filter a standardized client export to valid ids and names, and merge it to one row per client."""
    return merge_clients(filter_valid_clients(export), "row_id")
