"""Audits, anomaly detection and approximate aggregates over `invoice_records` and `client_records`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans import anomalies, audits, estimates
from ledgerflow.queries.inputs import (
    read_merged_clients,
    read_merged_invoices,
    read_ledger,
)
from ledgerflow.sources.tables import read_table


def stage_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls and distinct values per column, before and after merging and joining."""
    client_records = read_table(spark, data_dir, "client_records")
    return audits.compute_stage_metrics(
        read_table(spark, data_dir, "invoice_records"), client_records
    )


def invoice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice fields that conflict across source records, with the value the merge kept."""
    return audits.find_invoice_conflicts(read_table(spark, data_dir, "invoice_records"))


def source_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the retained, duplicate and overridden values from each source file."""
    return audits.source_contribution(read_table(spark, data_dir, "invoice_records"))


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag from invoice date to first arrival, by invoice month."""
    return audits.compute_delivery_lag(read_table(spark, data_dir, "invoice_records"))


def unmatched_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize invoiced amounts excluded from reports because they match no named client."""
    return audits.find_unmatched_invoices(read_ledger(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all source record amounts against the growth report."""
    invoice_records = read_table(spark, data_dir, "invoice_records")
    return audits.reconcile_revenue(
        invoice_records, read_merged_clients(spark, data_dir)
    )


def amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose total does not equal subtotal plus tax."""
    return anomalies.find_amount_mismatches(
        read_table(spark, data_dir, "invoice_records")
    )


def double_billed_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate charges billed under different invoice IDs."""
    return anomalies.find_duplicate_charges(read_merged_invoices(spark, data_dir))


def invoice_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices far above the median total for their client and shipment type."""
    return anomalies.find_outliers(read_merged_invoices(spark, data_dir))


def approx_billed_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct client and invoice counts per month, per year and overall."""
    return estimates.estimate_billed_clients(
        read_table(spark, data_dir, "invoice_records")
    )


def approx_invoice_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of invoice totals per shipment type and year."""
    return estimates.estimate_total_percentiles(read_merged_invoices(spark, data_dir))


def approx_overused_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client and invoice IDs that appear in more than 0.1% of records."""
    records = read_table(spark, data_dir, "invoice_records")
    return estimates.find_frequent_values(records, ["invoice_id", "client_id"])
