"""Revenue and pricing reports over the merged `invoice_records` and `client_records`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs import billing
from ledgerflow.plans import breakdowns, growth, pricing, rankings, statements
from ledgerflow.policy import DISCOUNTED
from ledgerflow.queries.inputs import (
    BOOKS_CLOSED_AT,
    read_merged_invoices,
    resolve_output_folder,
    read_ledger,
)
from ledgerflow.sources.tables import read_table


def revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clients by their invoiced total."""
    return rankings.revenue_ranking(read_ledger(spark, data_dir))


def top_clients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report of the top five clients by invoiced total."""
    report = rankings.get_top_clients(read_ledger(spark, data_dir))
    return billing.TOP_CLIENTS_REPORT.publish(
        report, resolve_output_folder(spark, output_dir)
    )


def discounted_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clients by discounted spend and include their undiscounted rank."""
    return rankings.discounted_ranking(read_ledger(spark, data_dir))


def top_discounted_clients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report of the top five clients by discounted spend."""
    report = rankings.get_top_clients(read_ledger(spark, data_dir), DISCOUNTED)
    return billing.TOP_DISCOUNTED_REPORT.publish(
        report, resolve_output_folder(spark, output_dir)
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's revenue share, cumulative share and ABC class."""
    return rankings.revenue_concentration(read_ledger(spark, data_dir))


def monthly_top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top five clients by revenue, with their previous month's rank."""
    return rankings.get_monthly_top_clients(read_ledger(spark, data_dir))


def monthly_growth(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report of each client's monthly revenue and growth."""
    report = growth.compute_monthly_growth(read_ledger(spark, data_dir))
    return billing.GROWTH_REPORT.publish(
        report, resolve_output_folder(spark, output_dir)
    )


def calendar_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's gap-filled monthly revenue with MoM change, YoY growth and trailing total."""
    return growth.calendar_growth(read_ledger(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue change into clients gained, clients lost, expansion and contraction."""
    return growth.build_revenue_bridge(read_ledger(spark, data_dir))


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly billed client counts and revenue for each sign-up year cohort."""
    return growth.compute_signup_cohorts(read_ledger(spark, data_dir))


def restate_monthly_revenue(
    spark: SparkSession, data_dir: str, closed_at: datetime = BOOKS_CLOSED_AT
) -> DataFrame:
    """Find monthly client totals changed by records received at or after `closed_at`."""
    ledger_at_close = read_ledger(spark, data_dir, received_before=closed_at)
    return growth.find_restated_months(ledger_at_close, read_ledger(spark, data_dir))


def revenue_by_tier_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by client tier as of the invoice date."""
    client_records = read_table(spark, data_dir, "client_records")
    return growth.revenue_by_tier_as_of(
        read_merged_invoices(spark, data_dir), client_records
    )


def rerouting_savings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report of each client's savings from discounts and rerouting EXPRESS to GROUND."""
    report = pricing.savings(read_ledger(spark, data_dir))
    return billing.SAVINGS_REPORT.publish(
        report, resolve_output_folder(spark, output_dir)
    )


def savings_over_percent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report of the clients that would save more than 50%."""
    report = pricing.over_percent(pricing.savings(read_ledger(spark, data_dir)))
    return billing.SAVINGS_OVER_PERCENT_REPORT.publish(
        report, resolve_output_folder(spark, output_dir)
    )


def savings_over_amount(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report of the clients that would save more than 500,000."""
    report = pricing.over_amount(pricing.savings(read_ledger(spark, data_dir)))
    return billing.SAVINGS_OVER_AMOUNT_REPORT.publish(
        report, resolve_output_folder(spark, output_dir)
    )


def savings_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's savings from each discount and from rerouting."""
    return pricing.compute_savings_breakdown(read_ledger(spark, data_dir))


def reprice_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's new shipment type and price, as used in the savings report."""
    return pricing.reprice(
        read_merged_invoices(spark, data_dir).drop("subtotal", "tax")
    )


def compare_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's rerouting savings against the discounted baseline."""
    return pricing.savings(read_ledger(spark, data_dir), baseline=DISCOUNTED)


def price_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's spend under every scenario in `rate_scenarios`."""
    rules = read_table(spark, data_dir, "rate_scenarios")
    return pricing.price_scenarios(read_ledger(spark, data_dir), rules)


def shipment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each client's invoices by year and shipment type."""
    return breakdowns.compute_shipment_mix(read_merged_invoices(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by tier, status and shipment type, with all subtotals."""
    return breakdowns.build_revenue_cube(read_ledger(spark, data_dir))


def client_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statement lines with each client's running balance and rolling 90-day total."""
    return statements.client_statements(read_merged_invoices(spark, data_dir))
