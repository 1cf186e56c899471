"""Queries over the text exports with known headers: `client_export_v*` and `invoice_export`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.ingest import exports
from ledgerflow.jobs.quarantine import split_invoice_export
from ledgerflow.queries.inputs import (
    read_client_exports,
    invoice_export,
    resolve_output_folder,
)


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported invoice's UTC date, month and source date format."""
    dates = exports.standardize_dates(invoice_export(spark, data_dir), "issued_on")
    return dates.select("row_id", "start_date", "form_no", "year_month")


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each exported client name has two words and normalize the valid names."""
    names = exports.normalize_names(read_client_exports(spark, data_dir))
    return names.select("version_no", "row_id", "is_valid", "client_name")


def union_client_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three client export versions into one table with the standard schema."""
    return read_client_exports(spark, data_dir)


def client_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which export versions contain each client and which fields differ between them."""
    return exports.client_version_diff(read_client_exports(spark, data_dir))


def validate_invoice_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the invoice export to typed columns and write valid and rejected rows separately."""
    return split_invoice_export(
        invoice_export(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def recover_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported amounts that fail standard parsing, with their recovered values."""
    return exports.recover_amounts(invoice_export(spark, data_dir))


def currency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals for non-USD currencies, which the reports do not convert."""
    return exports.currency_exposure(invoice_export(spark, data_dir))
