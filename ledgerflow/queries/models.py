"""Machine learning queries. Each also writes its evaluation metrics to `<output_dir>/Metrics`."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.ingest.intake import scan_landing
from ledgerflow.ingest.rules import plain_shape
from ledgerflow.learning import churn, column_roles, forecast, segments, shipment_types
from ledgerflow.policy import REPORTING_PERIOD, Period
from ledgerflow.queries.inputs import (
    read_landing_records,
    read_merged_invoices,
    resolve_output_folder,
    read_ledger,
)
from ledgerflow.sources.tables import read_table

# Train/test cutoff: models train on invoices dated before this day and are evaluated on or after it.
TEST_QUARTER = date(2025, 10, 1)


def client_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster clients into four segments by shipping behavior."""
    result = segments.segment_clients(read_merged_invoices(spark, data_dir))
    return result.report(f"{resolve_output_folder(spark, output_dir)}/Metrics/Segments")


def learn_column_roles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the role of each feed file column with a model trained on `column_labels`."""
    intake = scan_landing(read_landing_records(spark, data_dir), plain_shape)
    result = column_roles.learn_column_roles(
        intake, read_table(spark, data_dir, "column_labels")
    )
    return result.report(
        f"{resolve_output_folder(spark, output_dir)}/Metrics/Column_Roles"
    )


def predict_shipment_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the shipment type of invoices that lack a valid one or are in the holdout set."""
    result = shipment_types.predict_shipment_types(
        read_merged_invoices(spark, data_dir), TEST_QUARTER
    )
    return result.report(
        f"{resolve_output_folder(spark, output_dir)}/Metrics/Shipment_Types"
    )


def forecast_client_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each client's forecast and actual monthly revenue for the test quarter."""
    training_period = Period(REPORTING_PERIOD.first, TEST_QUARTER - timedelta(days=1))
    result = forecast.forecast_revenue(read_ledger(spark, data_dir), training_period)
    return result.report(f"{resolve_output_folder(spark, output_dir)}/Metrics/Forecast")


def client_churn_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each recently billed client's risk of churn (no invoices in the test quarter)."""
    result = churn.predict_churn_risk(read_ledger(spark, data_dir), TEST_QUARTER)
    return result.report(f"{resolve_output_folder(spark, output_dir)}/Metrics/Churn")
