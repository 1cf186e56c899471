"""Shared helpers for reading query inputs and resolving the output folder."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerflow.ingest.exports import CLIENT_EXPORT_HEADERS, stack_client_exports
from ledgerflow.operators.frames import ensure_min_partitions
from ledgerflow.plans.ledger import Ledger, merge_clients, merge_invoices
from ledgerflow.schema import FEEDS
from ledgerflow.sources.landing import Landing, read_archive
from ledgerflow.sources.restore import restore_folder
from ledgerflow.sources.tables import read_table
from ledgerflow.storage.scratch import create_scratch_folder

log = logging.getLogger(__name__)

BOOKS_CLOSED_AT = datetime(2026, 1, 1, tzinfo=UTC)


def read_merged_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_invoices(read_table(spark, data_dir, "invoice_records"))


def read_merged_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_clients(read_table(spark, data_dir, "client_records"))


def read_ledger(
    spark: SparkSession, data_dir: str, received_before: datetime | None = None
) -> Ledger:
    """Build the ledger from all records, or only from those received before the given cutoff."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("invoice_records", "client_records")
    ]
    if received_before is not None:
        tables = [table.where(col("received_at") < received_before) for table in tables]
    return Ledger.from_records(*tables)


def read_client_exports(
    spark: SparkSession, data_dir: str, *versions: int
) -> DataFrame:
    """Read the given client export versions (all by default) into the standard schema."""
    versions = versions or tuple(CLIENT_EXPORT_HEADERS)
    return stack_client_exports(
        {v: read_table(spark, data_dir, f"client_export_v{v}") for v in versions}
    )


def invoice_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "invoice_export"))


def read_landing_records(spark: SparkSession, data_dir: str, *feeds: str) -> Landing:
    """Read the given feeds (both by default) from the landing archive, reassembling multiline records."""
    return read_archive(spark, data_dir).of_feeds(*(feeds or FEEDS)).whole_records()


def restore_to_scratch_folder(archive: Landing) -> str:
    """Restore the archive's CSV files to a scratch folder and return its path."""
    folder = create_scratch_folder(archive.files.sparkSession, "landing").location
    restore_folder(archive, folder)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, defaulting to a scratch folder scoped to the application's lifetime."""
    if output_dir is None:
        output_dir = create_scratch_folder(spark, "output").location
        log.info("writing to %s", output_dir)
    return output_dir
