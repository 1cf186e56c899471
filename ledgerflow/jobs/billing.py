"""The billing job: build three curated tables and six reports from a landing folder of CSV files.

A run depends only on its input folder and fully overwrites each output, so it can be rerun after a
failure at any point. Other files in the output folder are not modified.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, count_distinct, desc, lit

from ledgerflow.functions.money import money_sum
from ledgerflow.ingest.loading import LoadedFeeds
from ledgerflow.operators.frames import reindex_by_values, union_all
from ledgerflow.operators.joins import Lookup
from ledgerflow.plans import pricing
from ledgerflow.plans.growth import compute_monthly_growth
from ledgerflow.plans.ledger import Ledger
from ledgerflow.plans.rankings import get_top_clients
from ledgerflow.policy import DEFAULT_POLICY, Policy
from ledgerflow.schema import MODEL_COLUMNS
from ledgerflow.session import run_concurrently
from ledgerflow.sources.landing import read_folder
from ledgerflow.storage.csv_tables import read_csv, write_csv
from ledgerflow.storage.scratch import checkpoint, stage


@dataclass(frozen=True)
class CsvOutput:
    """A CSV output's folder, sort order and control total column.

    Rows are sorted by `largest_first` descending, if set, and then by `keys`.
    """

    name: str
    keys: tuple[str, ...] = ("client_id",)
    largest_first: str | None = None
    amount: str | None = "total"

    def in_order(self, df: DataFrame) -> DataFrame:
        primary_sort = [desc(self.largest_first)] if self.largest_first else []
        return df.orderBy(*primary_sort, *map(asc_nulls_last, self.keys))

    def write(self, df: DataFrame, output_dir: str) -> None:
        """Sort and write `df`. The sort samples its input first, so `df` should be cheap to read twice."""
        write_csv(self.in_order(df), f"{output_dir}/{self.name}")

    def publish(self, df: DataFrame, output_dir: str) -> DataFrame:
        """Materialize `df` once, write it, and return it in the written order."""
        df = stage(df)
        self.write(df, output_dir)
        return self.in_order(df)


# Job outputs, named by their paths relative to the output folder.
_savings_output = partial(CsvOutput, largest_first="discounted_total", amount="savings")
CLIENT_TABLE = CsvOutput("Outputs/Clients_Merged_Cleaned", amount=None)
INVOICE_TABLE = CsvOutput("Outputs/Invoices_Merged_Cleaned", keys=("invoice_id",))
MODEL_TABLE = CsvOutput("Outputs/Clients_Invoices_Model", keys=("invoice_id",))
TOP_CLIENTS_REPORT = CsvOutput(
    "Analysis/Top5_Invoice_Outstanding", largest_first="total"
)
GROWTH_REPORT = CsvOutput(
    "Analysis/Month_Per_Month_Invoice_Growth", keys=("client_id", "year_month")
)
TOP_DISCOUNTED_REPORT = CsvOutput(
    "Analysis/Top5_Invoice_Discounts", largest_first="total"
)
SAVINGS_REPORT = _savings_output("Analysis/Total_Cost_Savings")
SAVINGS_OVER_PERCENT_REPORT = _savings_output("Analysis/Savings_Over_50percent")
SAVINGS_OVER_AMOUNT_REPORT = _savings_output("Analysis/Savings_Over_500k")

TABLES = (CLIENT_TABLE, INVOICE_TABLE, MODEL_TABLE)
REPORTS = (
    TOP_CLIENTS_REPORT,
    GROWTH_REPORT,
    TOP_DISCOUNTED_REPORT,
    SAVINGS_REPORT,
    SAVINGS_OVER_PERCENT_REPORT,
    SAVINGS_OVER_AMOUNT_REPORT,
)
INTAKE_REPORT = "Logs/Intake"


def run_billing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    policy: Policy = DEFAULT_POLICY,
) -> Ledger:
    """Run the billing job end to end and return the ledger that was written."""
    return bill(load_folder(spark, input_dir, output_dir, policy), output_dir)


def bill(feeds: LoadedFeeds, output_dir: str) -> Ledger:
    """Write the tables and reports for the loaded feeds."""
    ledger = write_tables(feeds.ledger(), output_dir)
    write_reports(ledger, output_dir, feeds.policy)
    return ledger


def load_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    policy: Policy = DEFAULT_POLICY,
) -> LoadedFeeds:
    """Load the feeds in `input_dir` and report skipped files and lines."""
    return LoadedFeeds.load(
        read_folder(spark, input_dir), f"{output_dir}/{INTAKE_REPORT}", policy
    )


def write_tables(ledger: Ledger, output_dir: str) -> Ledger:
    """Write the client, invoice and model tables, and return the materialized ledger."""
    spark = ledger.invoices.sparkSession
    ledger = Ledger(
        *run_concurrently(
            spark, partial(stage, ledger.invoices), partial(stage, ledger.clients)
        )
    )

    # Sort once for both the invoice and model tables: a broadcast join preserves the order.
    invoices = INVOICE_TABLE.in_order(ledger.invoices).persist()

    def write_model() -> None:
        client_names = Lookup.of_stored(
            ledger.clients.select("client_id", "client_name"), "client_id"
        )
        model = client_names.join(invoices, "left").select(*MODEL_COLUMNS)
        sorted_model = (
            model if client_names.fits_broadcast else MODEL_TABLE.in_order(model)
        )
        write_csv(sorted_model, f"{output_dir}/{MODEL_TABLE.name}")

    write_invoices = partial(write_csv, invoices, f"{output_dir}/{INVOICE_TABLE.name}")
    write_clients = partial(CLIENT_TABLE.write, ledger.clients, output_dir)
    try:
        run_concurrently(spark, write_invoices, write_model, write_clients)
    finally:
        invoices.unpersist()
    return ledger


def write_reports(ledger: Ledger, output_dir: str, policy: Policy) -> None:
    """Write the six reports using a single pass over the invoices."""
    monthly_ledger = Ledger(
        checkpoint(ledger.monthly_sums(policy.period)), ledger.clients
    )
    savings = checkpoint(pricing.savings(monthly_ledger, policy.rerouted))
    reports = {
        TOP_CLIENTS_REPORT: get_top_clients(monthly_ledger, count=policy.top_count),
        GROWTH_REPORT: compute_monthly_growth(monthly_ledger, policy.period),
        TOP_DISCOUNTED_REPORT: get_top_clients(
            monthly_ledger, policy.discounted, policy.top_count
        ),
        SAVINGS_REPORT: savings,
        SAVINGS_OVER_PERCENT_REPORT: pricing.over_percent(
            savings, policy.percent_limit
        ),
        SAVINGS_OVER_AMOUNT_REPORT: pricing.over_amount(savings, policy.amount_limit),
    }
    _write_all(savings.sparkSession, reports, output_dir)


def compute_control_totals(
    spark: SparkSession, output_dir: str, scale: int = 3
) -> DataFrame:
    """Read back each output and return its row count, distinct client count and total amount."""

    def read_output_amounts(output: CsvOutput) -> DataFrame:
        df = read_csv(spark, f"{output_dir}/{output.name}")
        amount = (col(output.amount) if output.amount else lit(None)).cast(
            f"decimal(38,{scale})"
        )
        return df.select(
            lit(output.name).alias("output_name"), "client_id", amount.alias("amount")
        )

    outputs = (*TABLES, *REPORTS)
    amounts = union_all(
        run_concurrently(
            spark, *(partial(read_output_amounts, output) for output in outputs)
        )
    )
    totals = amounts.groupBy("output_name").agg(
        count("*").alias("n_rows"),
        count_distinct("client_id").alias("n_clients"),
        money_sum("amount", scale).alias("amount"),
    )
    return reindex_by_values(
        totals, "output_name", lit([output.name for output in outputs])
    ).fillna(0)


def _write_all(
    spark: SparkSession, outputs: Mapping[CsvOutput, DataFrame], output_dir: str
) -> None:
    run_concurrently(
        spark,
        *(partial(output.write, df, output_dir) for output, df in outputs.items()),
    )
