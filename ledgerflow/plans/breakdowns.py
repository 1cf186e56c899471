"""Invoice and revenue breakdowns by shipment type and client segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping_id,
    lit,
    when,
    year,
)

from ledgerflow.functions.billing import SHIPMENT_TYPES, shipment_type_label
from ledgerflow.functions.money import money_sum
from ledgerflow.plans.ledger import Ledger


def compute_shipment_mix(invoices: DataFrame) -> DataFrame:
    """Count invoices by shipment type for each client and year.

    Includes the client's most frequent type for that year and for the previous year.
    """
    count_cols = {
        name: f"n_{shipment_type_label(name)}" for name in sorted(SHIPMENT_TYPES)
    }
    shipment_type = col("shipment_type")
    yearly_counts = (
        invoices.dropna(subset=["client_id", "start_date"])
        .groupBy("client_id", year("start_date").alias("invoice_year"))
        .agg(
            *(
                count_if(shipment_type == name).alias(column)
                for name, column in count_cols.items()
            ),
            (count("*") - count_if(shipment_type.isin(*count_cols))).alias("n_other"),
        )
    )
    max_count = greatest(*count_cols.values(), lit(1))
    main_type = coalesce(
        *(when(col(column) == max_count, name) for name, column in count_cols.items())
    )
    previous_year_window = (
        Window.partitionBy("client_id").orderBy("invoice_year").rangeBetween(-1, -1)
    )
    yearly_counts = yearly_counts.withColumn("main_type", main_type)
    return yearly_counts.withColumn(
        "previous_main_type", F.max("main_type").over(previous_year_window)
    )


def build_revenue_cube(ledger: Ledger) -> DataFrame:
    """Aggregate revenue by every combination of tier, status and shipment type.

    `level_no` is the grouping id: one bit per rolled-up column, distinguishing subtotals from actual
    nulls. Invoices are pre-aggregated so the cube's 8x expansion applies to only a few rows per client.
    """
    totals = ledger.invoices.groupBy("client_id", "shipment_type").agg(
        count("*").alias("n_invoices"), F.sum("total").alias("total")
    )
    totals = totals.join(
        ledger.clients.select("client_id", "tier", "status"), "client_id", "left"
    )
    cube = totals.cube("tier", "status", "shipment_type").agg(
        F.sum("n_invoices").alias("n_invoices"),
        count_distinct("client_id").alias("n_clients"),
        money_sum("total").alias("total"),
        grouping_id().cast("int").alias("level_no"),
    )
    return cube.select("level_no", *cube.columns[:-1])
