"""Statement lines with each client's running balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, unix_date

from ledgerflow.functions.money import coalesce_zero, to_wide_decimal
from ledgerflow.operators.frames import union_all
from ledgerflow.operators.ordered import (
    PreviousNonNull,
    RunningSum,
    add_window_measures,
)
from ledgerflow.storage.scratch import stage


def client_statements(invoices: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Number each client's invoices by date and add a running balance and a rolling total.

    The rolling total covers whole days, including the invoice date, so it is computed once per
    client and day. It is then unioned in as a row that sorts before that day's invoices and is
    forward-filled onto them.
    """
    keys = ["client_id", "start_date", "invoice_id"]
    entries = stage(invoices.select(*keys, "total").dropna(subset=keys))
    daily_totals = entries.groupBy("client_id", "start_date").agg(
        F.sum("total").alias("recent")
    )
    client_window = Window.partitionBy("client_id").orderBy(unix_date("start_date"))
    rolling_total = F.sum("recent").over(
        client_window.rangeBetween(1 - lookback_days, 0)
    )
    daily_totals = daily_totals.withColumn("recent", coalesce_zero(rolling_total))
    lines = add_window_measures(
        union_all([entries, daily_totals]),
        by=["client_id"],
        order=["start_date", "invoice_id"],
        entry_no=RunningSum(isnotnull("invoice_id").cast("int")),
        balance=RunningSum("total"),
        of_day=PreviousNonNull("recent"),
    )
    return lines.where(isnotnull("invoice_id")).select(
        "invoice_id",
        "client_id",
        "entry_no",
        "start_date",
        "total",
        to_wide_decimal(col("balance")).alias("balance"),
        to_wide_decimal(col("of_day")).alias(f"total_{lookback_days}_days"),
    )
