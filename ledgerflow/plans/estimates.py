"""Approximate aggregates that shuffle kilobytes of mergeable sketches instead of rows."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
    xxhash64,
    year,
)

from ledgerflow.functions.dates import month_of, year_month
from ledgerflow.operators.joins import Lookup
from ledgerflow.schema import MONEY_TYPE
from ledgerflow.storage.scratch import checkpoint

# 2^15 HLL registers give a standard error of 0.6%. A KLL sketch of this size has a rank error
# below 0.1%.
_HLL_LOG_REGISTERS = 15
_KLL_K = 4096


def estimate_billed_clients(records: DataFrame) -> DataFrame:
    """Estimate distinct clients and invoices per month, per year and overall from unmerged records.

    Only monthly sketches are built from the records; yearly and overall estimates use their unions.
    """
    id_cols = {"n_clients": "client_id", "n_invoices": "invoice_id"}

    def build_sketch(column: str) -> Column:
        # Hash first because the sketch ignores empty strings, which are valid ids here.
        return hll_sketch_agg(
            when(isnotnull(column), xxhash64(column)), _HLL_LOG_REGISTERS
        )

    monthly_sketches = (
        records.where(isnotnull("start_date"))
        .groupBy(month_of("start_date").alias("month"))
        .agg(
            count("*").alias("n_records"),
            *(build_sketch(name).alias(name) for name in id_cols.values()),
        )
    )
    periods = array(year_month("month"), date_format("month", "yyyy"), lit("all"))
    estimates = (
        hll_sketch_estimate(hll_union_agg(column)).alias(name)
        for name, column in id_cols.items()
    )
    return (
        monthly_sketches.withColumn("period_name", explode(periods))
        .groupBy("period_name")
        .agg(F.sum("n_records").alias("n_records"), *estimates)
    )


def estimate_total_percentiles(
    invoices: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the invoice total per shipment type and year.

    The sketch stores integer cents, so every estimate exactly matches a total in the input.
    """
    cents = (col("total") * 100).cast("long")
    sketches = (
        invoices.dropna(subset=["total", "start_date"])
        .groupBy("shipment_type", year("start_date").alias("invoice_year"))
        .agg(
            count("*").alias("n_invoices"),
            kll_sketch_agg_bigint(cents, _KLL_K).alias("kll"),
        )
    )

    def estimate_percentile(percentile: int) -> Column:
        estimate = kll_sketch_get_quantile_bigint("kll", lit(percentile / 100))
        return (estimate * Decimal("0.01")).cast(MONEY_TYPE)

    return sketches.withColumns(
        {f"p{pct}": estimate_percentile(pct) for pct in percentiles}
    ).drop("kll")


def find_frequent_values(
    records: DataFrame, columns: Sequence[str], support: float = 0.001
) -> DataFrame:
    """Find values in each given string column that occur in more than a `support` fraction of rows.

    A frequent-items sketch yields at most 2 / `support` candidates per column, with no false negatives.
    A second scan counts the candidates exactly, grouping all other values under null.
    """
    keys = ["column_name", "id_value"]
    frequent_items = (
        records.stat.freqItems(list(columns), support / 2)
        .toDF(*columns)
        .unpivot([], None, *keys)
    )
    candidates = frequent_items.select(
        "column_name", explode("id_value").alias("id_value")
    )
    candidates = Lookup.of(candidates.withColumn("suspect", col("id_value")), *keys)
    counts = checkpoint(
        candidates.join(records.unpivot([], list(columns), *keys), "left")
        .groupBy("column_name", col("suspect").alias("id_value"))
        .agg(count("*").alias("n_records"))
    )
    n_rows = counts.select(F.sum("n_records") / len(columns)).scalar()
    return counts.where(isnotnull("id_value") & (col("n_records") > n_rows * support))
