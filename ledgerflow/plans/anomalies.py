"""Invoice anomaly detection: duplicate charges, outliers and amount mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, datediff, greatest, least

from ledgerflow.functions.money import to_wide_decimal
from ledgerflow.operators.joins import Lookup
from ledgerflow.operators.merge import merge_with_origins, origin, add_origin_columns
from ledgerflow.operators.ordered import (
    PreviousNonNull,
    group_size,
    position,
    add_window_measures,
)
from ledgerflow.schema import AMOUNT_COLUMNS


def find_duplicate_charges(invoices: DataFrame, within_days: int = 7) -> DataFrame:
    """Return charges that repeat the same client and amount within `within_days` days.

    Each charge is compared only with the preceding one, so n identical charges yield n - 1 rows.
    """
    charges = invoices.select("invoice_id", "client_id", "start_date", "total").dropna()
    charges = add_window_measures(
        charges.where(col("total") > 0),
        by=["client_id", "total"],
        order=["start_date", "invoice_id"],
        previous_invoice_id=PreviousNonNull("invoice_id"),
        previous_date=PreviousNonNull("start_date"),
    )
    charges = charges.withColumn("days_apart", datediff("start_date", "previous_date"))
    return charges.where(col("days_apart") <= within_days).drop("previous_date")


def find_outliers(
    invoices: DataFrame, factor: int = 10, min_invoices: int = 10
) -> DataFrame:
    """Return charges above `factor` times the exact lower median for their client and shipment type."""
    group_keys = ["client_id", "shipment_type"]
    charges = invoices.select("invoice_id", *group_keys, "total").dropna(
        subset=group_keys
    )
    ranked = add_window_measures(
        charges.where(col("total") > 0),
        by=group_keys,
        order=["total", "invoice_id"],
        place=position(),
        n_invoices=group_size(),
    )
    n_invoices = col("n_invoices")
    medians = ranked.where(
        (n_invoices >= min_invoices) & (col("place") == ceil(n_invoices / 2))
    )
    medians = medians.select(
        *group_keys, col("total").alias("median_total"), n_invoices
    )
    with_medians = Lookup.of(medians, *group_keys).join(ranked.select(*charges.columns))
    return with_medians.where(col("total") > col("median_total") * factor)


def find_amount_mismatches(invoice_records: DataFrame) -> DataFrame:
    """Return merged invoices where total != subtotal + tax, flagging amounts from different records."""
    fields = ["client_id", *AMOUNT_COLUMNS]
    invoices = merge_with_origins(
        add_origin_columns(invoice_records, fields, "record_id"), "invoice_id", fields
    )
    origin_cols = [origin(column) for column in AMOUNT_COLUMNS]
    return invoices.select(
        "invoice_id",
        *fields,
        to_wide_decimal(col("total") - col("subtotal") - col("tax")).alias(
            "difference"
        ),
        (least(*origin_cols) != greatest(*origin_cols)).alias("is_mixed"),
    ).where(col("difference") != 0)
