"""Alternatives to the default first-non-null merge for consolidating client records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    struct,
    unix_micros,
    when,
)

from ledgerflow.operators.merge import keep_first_row, last_value
from ledgerflow.operators.ordered import (
    PreviousNonNull,
    group_size,
    position,
    add_window_measures,
)
from ledgerflow.plans.ledger import merge_clients
from ledgerflow.schema import CLIENT_COLUMNS


def get_first_client_records(records: DataFrame) -> DataFrame:
    """Deduplicate by client id, keeping the entire first record and adding a record count."""
    client_records = records.select(*CLIENT_COLUMNS, "record_id")
    return keep_first_row(
        client_records, "client_id", "record_id", count("*").alias("n_records")
    )


def merge_clients_with_active_priority(records: DataFrame) -> DataFrame:
    """Merge client records, giving ACTIVE status precedence, and add the first and latest status."""
    clients = merge_clients(
        records,
        "record_id",
        bool_or(col("status") == "ACTIVE").alias("was_active"),
        last_value("status", struct("received_at", "record_id")).alias("latest_status"),
    )
    status = when(col("was_active"), "ACTIVE").otherwise(col("status"))
    clients = clients.withColumns({"first_status": col("status"), "status": status})
    return clients.select(*CLIENT_COLUMNS, "first_status", "latest_status")


def client_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each client's status and tier, based on `received_at`.

    Nulls mean no change and are forward-filled. The current version has a null `valid_to`.
    """
    tracked_cols = ("status", "tier")
    updates = (
        records.where(isnotnull("client_id"))
        .groupBy("client_id", col("received_at").alias("valid_from"))
        .agg(*(last_value(name, "record_id").alias(name) for name in tracked_cols))
    )
    lag_measures = {f"{name}_before": PreviousNonNull(name) for name in tracked_cols}
    updates = add_window_measures(
        updates, ["client_id"], ["valid_from"], place=position(), **lag_measures
    )
    filled = updates.withColumns(
        {name: coalesce(name, f"{name}_before") for name in tracked_cols}
    )
    changes = filled.where(
        (col("place") == 1) | (struct(*tracked_cols) != struct(*lag_measures))
    )

    versions = add_window_measures(
        changes.select("client_id", *tracked_cols, "valid_from"),
        by=["client_id"],
        order=[-unix_micros("valid_from")],
        valid_to=PreviousNonNull("valid_from"),
        from_last=position(),
        n_periods=group_size(),
    )
    version_no = (
        (col("n_periods") - col("from_last") + 1).cast("int").alias("version_no")
    )
    return versions.select(
        "client_id", version_no, *tracked_cols, "valid_from", "valid_to"
    )
