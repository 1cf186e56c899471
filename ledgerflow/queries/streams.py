"""Backfill queries. Each replays historical data through a streaming job and returns its output table."""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.queries.inputs import resolve_output_folder
from ledgerflow.sources.landing import read_archive
from ledgerflow.sources.tables import read_table
from ledgerflow.storage.folders import Folder
from ledgerflow.storage.scratch import create_scratch_folder
from ledgerflow.streaming.alerts import SavingsAlerts
from ledgerflow.streaming.base import StreamJob
from ledgerflow.streaming.landing import LandingInvoices
from ledgerflow.streaming.model import BillingModel
from ledgerflow.streaming.records import BillingSpells, DistinctRecords, FeedHealth
from ledgerflow.streaming.replay import replay_landing, replay_records
from ledgerflow.streaming.revenue import MonthlyRevenue

Job = TypeVar("Job", bound=StreamJob)


def stream_landing_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the invoice table as landing files arrive."""
    job = _create_job(LandingInvoices, spark, output_dir)
    replay_landing(job, read_archive(spark, data_dir))
    return job.result()


def stream_distinct_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stream of invoice records."""
    return _backfill(DistinctRecords, spark, data_dir, output_dir).result()


def stream_billing_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the billing model from both streams, flagging invoices that arrived before their client."""
    return _backfill(
        BillingModel, spark, data_dir, output_dir, "client_records"
    ).result()


def stream_monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain monthly revenue per shipment type, handling duplicates and corrections."""
    return _backfill(MonthlyRevenue, spark, data_dir, output_dir).result()


def stream_savings_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per client on the day its potential savings first exceed 500,000."""
    job = _backfill(SavingsAlerts, spark, data_dir, output_dir)
    job.close_day()
    return job.result()


def stream_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count invalid IDs, missing totals and late records over 7-day sliding windows."""
    return _backfill(FeedHealth, spark, data_dir, output_dir).result()


def stream_billing_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each client's billing activity into sessions separated by inactivity gaps."""
    return _backfill(BillingSpells, spark, data_dir, output_dir).result()


def _create_job(kind: type[Job], spark: SparkSession, output_dir: str | None) -> Job:
    job_dir = f"{resolve_output_folder(spark, output_dir)}/Streams/{kind.__name__}"
    if Folder(spark, job_dir).exists():
        raise FileExistsError(
            f"{job_dir} holds an earlier backfill, which would be counted twice"
        )
    return kind(spark, create_scratch_folder(spark, "inbox").location, job_dir)


def _backfill(
    kind: type[Job],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    *more_tables: str,
) -> Job:
    job = _create_job(kind, spark, output_dir)
    table_names = ("invoice_records", *more_tables)
    replay_records(
        job, {name: read_table(spark, data_dir, name) for name in table_names}
    )
    return job
