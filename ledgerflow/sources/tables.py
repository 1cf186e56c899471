"""Read the Parquet tables in a data folder with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schema import CLIENT_COLUMNS, INVOICE_COLUMNS, ddl


def _build_export_schema(*columns: str) -> str:
    return ", ".join(["row_id bigint", *(f"{column} string" for column in columns)])


def _records(*columns: str) -> str:
    return (
        f"record_id bigint, {ddl(*columns)}, source_file string, received_at timestamp"
    )


SCHEMAS = {
    **dict.fromkeys(
        ["landing_files", "branch_files"], "file_path string, arrived_at timestamp"
    ),
    **dict.fromkeys(
        ["landing_lines", "branch_lines"],
        "file_path string, line_no bigint, line string",
    ),
    "column_labels": "file_path string, column_no int, label string",
    "client_export_v1": _build_export_schema(
        "client_id", "client_name", "status", "created_at"
    ),
    "client_export_v2": _build_export_schema("id", "name", "tier", "acct_open_date"),
    "client_export_v3": _build_export_schema(
        "customer_key", "display_name", "active_flag", "signup_ts", "currency"
    ),
    "invoice_export": _build_export_schema(
        "inv_no",
        "account",
        "bill_to",
        "issued_on",
        "subtotal",
        "tax",
        "total",
        "ship_mode",
        "currency",
        "memo",
    ),
    "client_records": _records(*CLIENT_COLUMNS),
    "invoice_records": _records(*INVOICE_COLUMNS),
    "rate_scenarios": "scenario string, shipment_type string, reroute_to string, rate decimal(3,2)",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a folder of part files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
