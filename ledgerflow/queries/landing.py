"""Queries over the landing archive tables, `landing_files` and `landing_lines`.

Jobs that read a folder in production run against one restored from the archive. Audits query the
archive tables directly.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerflow.ingest import amount_columns, free_dates, intake, profiles, redeliveries
from ledgerflow.ingest.inference import explode_column_roles, infer_layouts
from ledgerflow.ingest.intake import scan_landing
from ledgerflow.ingest.loading import LoadedFeeds
from ledgerflow.ingest.rules import plain_shape
from ledgerflow.jobs import billing
from ledgerflow.jobs.quarantine import quarantine_lines
from ledgerflow.plans.audits import classify_date_changes
from ledgerflow.policy import Policy
from ledgerflow.queries.inputs import (
    read_landing_records,
    resolve_output_folder,
    restore_to_scratch_folder,
)
from ledgerflow.schema import CLIENTS, INVOICES
from ledgerflow.sources.landing import read_archive, read_folder
from ledgerflow.sources.restore import restore_folder, with_archive_line_numbers
from ledgerflow.storage.scratch import checkpoint

FIRST_RUN_AT = datetime(2025, 7, 1, tzinfo=UTC)


def billing_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the billing job end to end and return the control totals of its nine outputs."""
    output_dir = resolve_output_folder(spark, output_dir)
    billing.run_billing(
        spark, restore_to_scratch_folder(read_archive(spark, data_dir)), output_dir
    )
    return billing.compute_control_totals(spark, output_dir)


def billing_rerun(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run_at: datetime = FIRST_RUN_AT,
) -> DataFrame:
    """Simulate failure recovery and return the control totals after each of two completed runs.

    The first run processes the files that arrived before `first_run_at`. The second processes all
    files, is interrupted after writing the tables but before the reports, and is then rerun in full.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    archive = read_archive(spark, data_dir)
    in_first_run = col("arrived_at") < first_run_at
    landing_dir = restore_to_scratch_folder(archive.where(in_first_run))

    def run_and_checkpoint_totals(run_no: int) -> DataFrame:
        billing.run_billing(spark, landing_dir, output_dir)
        totals = billing.compute_control_totals(spark, output_dir)
        return checkpoint(totals.select(lit(run_no).alias("run_no"), "*"))

    first_run_totals = run_and_checkpoint_totals(1)
    restore_folder(archive.where(~in_first_run), landing_dir)
    billing.write_tables(
        billing.load_folder(spark, landing_dir, output_dir).ledger(), output_dir
    )
    return first_run_totals.unionByName(run_and_checkpoint_totals(2))


def client_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the client dimension table from all client files."""
    output_dir = resolve_output_folder(spark, output_dir)
    feeds = _load_archived_feeds(spark, data_dir, output_dir, CLIENTS)
    return billing.CLIENT_TABLE.publish(feeds.clients(), output_dir)


def invoice_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the invoice fact table from all invoice files."""
    output_dir = resolve_output_folder(spark, output_dir)
    feeds = _load_archived_feeds(spark, data_dir, output_dir, INVOICES)
    return billing.INVOICE_TABLE.publish(feeds.invoices(), output_dir)


def landing_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both feeds and write the invoices enriched with client names."""
    output_dir = resolve_output_folder(spark, output_dir)
    feeds = _load_archived_feeds(spark, data_dir, output_dir, CLIENTS, INVOICES)
    return billing.MODEL_TABLE.publish(feeds.ledger().model(), output_dir)


def load_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the intake report and return every cell of the readable feed files with its source header."""
    archive = read_archive(spark, data_dir)
    landing = with_archive_line_numbers(
        read_folder(spark, restore_to_scratch_folder(archive)), archive
    )
    scan = scan_landing(landing, plain_shape)
    intake.report_intake(
        scan, f"{resolve_output_folder(spark, output_dir)}/{billing.INTAKE_REPORT}"
    )
    return intake.explode_cells(scan.rows())


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file by feed and state (read, unreadable or ignored)."""
    return intake.classify_files(read_archive(spark, data_dir))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ingested and skipped files and lines per feed."""
    return intake.summarize_feeds(
        intake.build_file_report(
            scan_landing(read_archive(spark, data_dir), plain_shape)
        )
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's match rate for each detection rule."""
    return profiles.profile_columns(scan_landing(read_landing_records(spark, data_dir)))


def sampled_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's detection rule match rates from a sample of 500 rows per file."""
    return profiles.profile_sampled_columns(read_landing_records(spark, data_dir))


def infer_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the role of each column in each file and count the rows dropped by its validation."""
    return explode_column_roles(
        infer_layouts(scan_landing(read_landing_records(spark, data_dir)))
    )


def standardize_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of all client files, cleaned and mapped to the five standard columns."""
    return LoadedFeeds.load(read_landing_records(spark, data_dir, CLIENTS)).rows(
        CLIENTS
    )


def standardize_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of all invoice files, cleaned and mapped to the seven standard columns."""
    return LoadedFeeds.load(read_landing_records(spark, data_dir, INVOICES)).rows(
        INVOICES
    )


def quarantine_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every line rejected during loading or cleaning to a quarantine folder, with the reason."""
    return quarantine_lines(
        read_landing_records(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per feed: the header layouts, when each was seen and how it was mapped."""
    scan = scan_landing(read_landing_records(spark, data_dir))
    return profiles.detect_schema_drift(scan, infer_layouts(scan))


def file_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed file's valid and rejected line counts and its missing standard columns."""
    scan = scan_landing(read_landing_records(spark, data_dir))
    return profiles.build_file_scorecard(scan, infer_layouts(scan))


def date_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file's date formats and count the dates with ambiguous day/month order."""
    landing = read_landing_records(spark, data_dir)
    return profiles.profile_date_formats(landing, infer_layouts(scan_landing(landing)))


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every date in the feed files using the format inferred for its column."""
    return free_dates.parse_free_form_dates(
        scan_landing(read_landing_records(spark, data_dir), plain_shape)
    )


def redate_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run billing on the branch archive with date formats inferred per file and report changed dates."""
    output_dir = resolve_output_folder(spark, output_dir)
    landing_dir = restore_to_scratch_folder(read_archive(spark, data_dir, "branch"))
    feeds = billing.load_folder(
        spark, landing_dir, output_dir, Policy(own_date_conventions=True)
    )
    baseline_invoices = LoadedFeeds.load(feeds.landing.of_feeds(INVOICES)).invoices()
    return classify_date_changes(
        billing.bill(feeds, output_dir).model(), baseline_invoices
    )


def infer_amount_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each invoice file's amount columns by checking that subtotal + tax = total.

    Also report the total amount that was not loaded because of nonstandard headers.
    """
    return amount_columns.infer_amount_columns(
        LoadedFeeds.load(read_landing_records(spark, data_dir, INVOICES))
    )


def near_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of files that share most of their lines."""
    return redeliveries.near_duplicate_files(read_archive(spark, data_dir).lines)


def _load_archived_feeds(
    spark: SparkSession, data_dir: str, output_dir: str, *feeds: str
) -> LoadedFeeds:
    archive = read_archive(spark, data_dir).of_feeds(*feeds)
    return billing.load_folder(spark, restore_to_scratch_folder(archive), output_dir)
