"""Data quality audits for the merge and join stages, and revenue reconciliation."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    equal_null,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    stack,
    struct,
    when,
    xxhash64,
)

from ledgerflow.functions.dates import to_utc_date, year_month
from ledgerflow.functions.money import money_sum, safe_divide, to_wide_decimal
from ledgerflow.functions.text import ascii_upper, strip
from ledgerflow.operators.frames import reindex_by_values, union_all
from ledgerflow.operators.joins import Lookup, join_on, salted_join
from ledgerflow.operators.merge import merge_with_origins, origin, add_origin_columns
from ledgerflow.plans.ledger import Ledger, merge_clients, merge_invoices
from ledgerflow.policy import REPORTING_PERIOD, Period
from ledgerflow.schema import (
    CLIENT_COLUMNS,
    INVOICE_COLUMNS,
    INVOICE_FIELDS,
    MODEL_COLUMNS,
)
from ledgerflow.storage.scratch import checkpoint, stage

RECONCILIATION_BUCKETS = (
    "lost_without_id",
    "superseded",
    "no_named_client",
    "undated",
    "outside_window",
    "reported",
)


def compute_column_metrics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row, null and exact distinct counts for each column in a single pass."""
    metric_structs = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            (count("*") - count(name)).alias("n_null"),
            count_distinct(name).alias("n_distinct"),
        )
        for name in columns
    )
    metrics = df.agg(array(*metric_structs).alias("entries")).select(inline("entries"))
    return metrics.withColumn("null_rate", safe_divide("n_null", "n_rows"))


def compute_stage_metrics(
    invoice_records: DataFrame, client_records: DataFrame
) -> DataFrame:
    """Run `compute_column_metrics` before and after merging, and after the join."""
    ledger = Ledger(
        stage(merge_invoices(invoice_records)),
        checkpoint(merge_clients(client_records)),
    )
    stage_metrics = {
        "client_records": compute_column_metrics(client_records, CLIENT_COLUMNS),
        "clients": compute_column_metrics(ledger.clients, CLIENT_COLUMNS),
        "invoice_records": compute_column_metrics(invoice_records, INVOICE_COLUMNS),
        "invoices": compute_column_metrics(ledger.invoices, INVOICE_COLUMNS),
        "model": compute_column_metrics(ledger.model(), MODEL_COLUMNS),
    }
    return union_all(
        df.select(lit(name).alias("stage"), "*") for name, df in stage_metrics.items()
    )


def find_invoice_conflicts(records: DataFrame) -> DataFrame:
    """Return each invoice's conflicting fields, with the retained and first conflicting values.

    A cheap aggregation finds the few invoices with conflicts, so only their records are unpivoted.
    """

    def has_conflict(field: str) -> Column:
        value_hash = when(isnotnull(field), xxhash64(field))
        return F.min(value_hash) != F.max(value_hash)

    records = records.where(isnotnull("invoice_id"))
    has_any_conflict = greatest(*map(has_conflict, INVOICE_FIELDS)).alias("is_disputed")
    conflicting_invoices = (
        records.groupBy("invoice_id").agg(has_any_conflict).where("is_disputed")
    )
    string_cols = (col(field).cast("string") for field in INVOICE_FIELDS)
    distinct_values = checkpoint(
        Lookup.of(conflicting_invoices.select("invoice_id"), "invoice_id")
        .join(records, "semi")
        .select("invoice_id", "record_id", *string_cols)
        .unpivot(["invoice_id", "record_id"], None, "column_name", "value")
        .dropna()
        .groupBy("invoice_id", "column_name", "value")
        .agg(F.min("record_id").alias("record_id"))
    )

    group_keys = ["invoice_id", "column_name"]
    counts = (
        distinct_values.groupBy(*group_keys)
        .agg(count("*").alias("n_values"))
        .where("n_values > 1")
    )
    # Spark also applies the rank limit before the shuffle, so no task receives all of an invoice's rows.
    row_number = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy("record_id")
    )
    first_two = distinct_values.withColumn("place", row_number).where(col("place") <= 2)
    value_pairs = first_two.groupBy(*group_keys).agg(
        F.min("record_id").alias("kept_record_id"),
        min_by("value", "record_id").alias("kept_value"),
        F.max("record_id").alias("rival_record_id"),
        max_by("value", "record_id").alias("rival_value"),
    )
    return counts.join(value_pairs, group_keys)


def source_contribution(records: DataFrame) -> DataFrame:
    """Count the values in each source file that were selected, redundant or overridden in the merge."""
    first_record_id = F.min("record_id").alias("first_record_id")
    with_origins = add_origin_columns(records, INVOICE_FIELDS, "record_id")
    merged = merge_with_origins(
        with_origins, "invoice_id", INVOICE_FIELDS, first_record_id
    )
    merged = merged.select("invoice_id", struct(*merged.columns[1:]).alias("merged"))
    records = records.select("record_id", "source_file", *INVOICE_COLUMNS)
    joined = salted_join(records, merged, ["invoice_id"], "inner", null_safe=True)

    def count_fields(predicate: Callable[[str], Column]) -> Column:
        return sum(count_if(predicate(field)) for field in INVOICE_FIELDS)

    n_supplied = count_fields(
        lambda field: col("record_id") == col(f"merged.{origin(field)}")
    )
    n_equal = count_fields(lambda field: col(field) == col(f"merged.{field}"))
    n_different = count_fields(lambda field: col(field) != col(f"merged.{field}"))
    return joined.groupBy("source_file").agg(
        count("*").alias("n_records"),
        count_if(col("record_id") == col("merged.first_record_id")).alias("n_first"),
        n_supplied.alias("n_supplied"),
        (n_equal - n_supplied).alias("n_repeated"),
        n_different.alias("n_overruled"),
    )


def compute_delivery_lag(
    records: DataFrame, threshold_days: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Compute the share of each month's invoices first received within each of `threshold_days`.

    This indicates how long to wait for late-arriving data before closing a month. Invoices received
    before their invoice date are counted in `n_postdated` and excluded from the shares and maximum lag.
    """
    invoices = merge_invoices(
        records, "record_id", F.min("received_at").alias("first_received")
    )
    lag_days = datediff(to_utc_date("first_received"), "start_date")
    invoices = invoices.withColumn("lag", when(lag_days >= 0, lag_days))
    counts = count("*").alias("n_invoices"), count_if(isnull("lag")).alias(
        "n_postdated"
    )
    shares = (
        avg((col("lag") <= n).cast("int")).alias(f"within_{n}_days")
        for n in threshold_days
    )
    return (
        invoices.where(isnotnull("start_date"))
        .groupBy(year_month("start_date").alias("year_month"))
        .agg(*counts, *shares, F.max("lag").alias("longest_lag"))
    )


def classify_date_changes(
    invoices: DataFrame, default_invoices: DataFrame
) -> DataFrame:
    """Add each invoice's `default_date` and label its `start_date` as same, found, lost or moved."""
    default_dates = default_invoices.select(
        "invoice_id", col("start_date").alias("default_date")
    )
    outcome = (
        when(equal_null("start_date", "default_date"), "same")
        .when(isnull("default_date"), "found")
        .when(isnull("start_date"), "lost")
        .otherwise("moved")
    )
    return join_on(
        invoices, default_dates, ["invoice_id"], "left", null_safe=True
    ).withColumn("outcome", outcome)


def find_unmatched_invoices(ledger: Ledger) -> DataFrame:
    """Summarize invoices that match no named client by client id, with a suggested id correction."""
    totals = ledger.invoices.groupBy("client_id").agg(
        count("*").alias("n_invoices"), money_sum("total").alias("total")
    )
    clients = ledger.clients.select(
        "client_id", isnotnull("client_name").alias("is_named")
    )
    reason = (
        when(isnull("client_id"), "no_client_id")
        .when(isnull("is_named"), "unknown_client")
        .when(~col("is_named"), "nameless_client")
    )
    classified = totals.join(clients, "client_id", "left").withColumn("reason", reason)
    candidate_ids = ledger.named_clients().select(col("client_id").alias("repair_id"))
    return (
        classified.where(isnotnull("reason"))
        .join(
            candidate_ids, ascii_upper(strip("client_id")) == col("repair_id"), "left"
        )
        .select("client_id", "reason", "n_invoices", "total", "repair_id")
    )


def reconcile_revenue(
    invoice_records: DataFrame, clients: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Reconcile source record totals with the growth report.

    Each total falls into exactly one of `RECONCILIATION_BUCKETS`: either reported or the reason it
    was excluded. An invoice's discarded amount is the sum of its records minus the merged total,
    which avoids joining the records back to the merged invoice.
    """
    invoices = merge_invoices(
        invoice_records,
        "record_id",
        count("total").alias("n_delivered"),
        F.sum("total").alias("delivered"),
    )
    discarded_bucket = when(isnull("invoice_id"), "lost_without_id").otherwise(
        "superseded"
    )
    retained_bucket = (
        when(isnull("start_date"), "undated")
        .when(period.contains("start_date"), "reported")
        .otherwise("outside_window")
    )
    totals = (
        invoices.where(isnotnull("total"))
        .groupBy(
            "client_id", discarded_bucket.alias("loss"), retained_bucket.alias("fate")
        )
        .agg(
            count("*").alias("n_kept"),
            F.sum("total").alias("kept"),
            F.sum(col("n_delivered") - 1).alias("n_lost"),
            F.sum(col("delivered") - col("total")).alias("lost"),
        )
        .join(clients.select("client_id", "client_name"), "client_id", "left")
    )
    retained_bucket = when(isnull("client_name"), "no_named_client").otherwise(
        col("fate")
    )
    unpivot_expr = stack(
        lit(2),
        retained_bucket,
        "n_kept",
        to_wide_decimal(col("kept")),
        "loss",
        "n_lost",
        to_wide_decimal(col("lost")),
    )
    bucket_totals = (
        totals.select(unpivot_expr.alias("bucket", "n_records", "total"))
        .groupBy("bucket")
        .agg(F.sum("n_records").alias("n_records"), F.sum("total").alias("total"))
    )
    return reindex_by_values(
        bucket_totals, "bucket", lit(list(RECONCILIATION_BUCKETS))
    ).fillna(0)
