"""Quarantine rejected records with their rejection reason so that senders can fix them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerflow.ingest.exports import (
    ACCEPTED,
    validate_invoices,
    with_validation_status,
)
from ledgerflow.ingest.loading import LoadedFeeds
from ledgerflow.policy import DEFAULT_POLICY, Policy
from ledgerflow.sources.landing import Landing
from ledgerflow.storage.parquet_tables import replace_table

REJECTED_LINES = "Quarantine/Lines"
ACCEPTED_EXPORT = "Outputs/Invoice_Export"
REJECTED_EXPORT = "Quarantine/Invoice_Export"


def quarantine_lines(
    landing: Landing, output_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Overwrite the quarantine table with the landing's rejected lines and return them."""
    rejected = LoadedFeeds.load(landing, policy=policy).rejected()
    return replace_table(rejected, f"{output_dir}/{REJECTED_LINES}")


def split_invoice_export(export: DataFrame, output_dir: str) -> DataFrame:
    """Write an export's accepted rows (typed) and rejected rows (raw) with their validation status.

    Returns the union of the two written tables, with all rows typed.
    """
    is_accepted = col("verdict") == ACCEPTED
    accepted = replace_table(
        validate_invoices(export).where(is_accepted), f"{output_dir}/{ACCEPTED_EXPORT}"
    )
    rejected = replace_table(
        with_validation_status(export).where(~is_accepted),
        f"{output_dir}/{REJECTED_EXPORT}",
    )
    return accepted.unionByName(validate_invoices(rejected))
