"""Queries that consolidate `client_records` and `invoice_records` and persist the results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerflow.functions.dates import to_utc_date
from ledgerflow.jobs.monthly_model import MonthlyModel
from ledgerflow.jobs.upserts import ClientStore, InvoiceStore, prepare_client_export
from ledgerflow.jobs.withdrawals import RevocableInvoiceStore, diff_invoices
from ledgerflow.plans import clients
from ledgerflow.policy import Period
from ledgerflow.queries.inputs import (
    BOOKS_CLOSED_AT,
    read_client_exports,
    read_merged_clients,
    read_merged_invoices,
    resolve_output_folder,
    read_ledger,
)
from ledgerflow.sources.tables import read_table
from ledgerflow.storage.parquet_tables import replace_table

LOAD_BOUNDARIES = (datetime(2025, 7, 1, tzinfo=UTC), BOOKS_CLOSED_AT)
FAULTY_PERIOD = Period(date(2025, 3, 1), date(2025, 3, 31))


def merge_client_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per client, with the first non-null value of each column."""
    return read_merged_clients(spark, data_dir)


def merge_invoice_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per invoice, with the first non-null value of each column."""
    return read_merged_invoices(spark, data_dir)


def billing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every merged invoice with its client's name."""
    return read_ledger(spark, data_dir).model()


def enrich_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every merged invoice with all amount and client columns, for ad hoc analysis."""
    return read_ledger(spark, data_dir).enriched(
        "client_name", "status", "start_date", "tier"
    )


def keep_first_client_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate client records, keeping each client's first record unchanged."""
    return clients.get_first_client_records(
        read_table(spark, data_dir, "client_records")
    )


def merge_clients_prefer_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge client records, giving ACTIVE precedence in status conflicts."""
    return clients.merge_clients_with_active_priority(
        read_table(spark, data_dir, "client_records")
    )


def client_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each client's status and tier."""
    history = clients.client_history(read_table(spark, data_dir, "client_records"))
    return replace_table(
        history, f"{resolve_output_folder(spark, output_dir)}/Outputs/Client_History"
    )


def upsert_invoice_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boundaries: Sequence[datetime] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Upsert invoice records into the fact table, starting a new batch at each `received_at` boundary."""
    records = read_table(spark, data_dir, "invoice_records")
    store = InvoiceStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/Stores/Invoices"
    )
    batches = []
    for boundary in boundaries:
        batches.append(records.where(col("received_at") < boundary))
        records = records.where(col("received_at") >= boundary)
    store.apply(*batches, records)
    return store.read()


def upsert_client_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the merged clients, then insert new clients and fill nulls from the second client export."""
    store = ClientStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/Stores/Clients"
    )
    store.apply(
        read_merged_clients(spark, data_dir),
        prepare_client_export(read_client_exports(spark, data_dir, 2)),
    )
    return store.read()


def withdraw_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    faulty: Period = FAULTY_PERIOD,
) -> DataFrame:
    """Store invoices, retract source files with any record received during `faulty`, and return the diff."""
    records = read_table(spark, data_dir, "invoice_records")
    store = RevocableInvoiceStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/Stores/Revocable_Invoices"
    )
    store.load(records)
    invoices_before = store.read()
    store.withdraw(
        records.where(to_utc_date("received_at").between(faulty.first, faulty.last))
    )
    return diff_invoices(invoices_before, store.read())


def publish_model_by_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    closed_at: datetime = BOOKS_CLOSED_AT,
) -> DataFrame:
    """Refresh the billing model's changed monthly partitions, first seeding a new table as of `closed_at`."""
    table = MonthlyModel(
        spark, f"{resolve_output_folder(spark, output_dir)}/Stores/Model"
    )
    if table.is_new():
        table.refresh(read_ledger(spark, data_dir, received_before=closed_at).model())
    return table.refresh(read_ledger(spark, data_dir).model())
