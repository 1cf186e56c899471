"""Queries that match invoices and clients by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans import matching
from ledgerflow.queries.inputs import read_merged_clients, read_ledger
from ledgerflow.sources.tables import read_table


def resolve_invoices_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the client of each exported invoice that has no valid account but a unique name match."""
    invoices = read_table(spark, data_dir, "invoice_export")
    return matching.resolve_by_name(invoices, read_merged_clients(spark, data_dir))


def suggest_client_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest clients for invoices without an account by fuzzy name match (edit distance <= 2)."""
    invoices = read_table(spark, data_dir, "invoice_export")
    return matching.suggest_clients(invoices, read_merged_clients(spark, data_dir))


def duplicate_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of likely duplicate client accounts, with their revenue."""
    return matching.find_duplicate_groups(read_ledger(spark, data_dir))
