"""Helpers for building small test tables and comparing results."""

from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerflow import Ledger
from ledgerflow.schema import CLIENT_COLUMNS, INVOICE_COLUMNS
from ledgerflow.sources.landing import Landing
from ledgerflow.sources.tables import SCHEMAS


def make_arrow_table(schema, rows):
    schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_landing(spark, files):
    """Build a `Landing` from a dict mapping file names to lists of lines."""
    listing = [(name, parse_utc_timestamp("2024-01-01")) for name in files]
    lines = [
        (name, line_no, line)
        for name, content in files.items()
        for line_no, line in enumerate(content, 1)
    ]
    return Landing(
        table(spark, SCHEMAS["landing_files"], listing),
        table(spark, SCHEMAS["landing_lines"], lines),
    )


def make_ledger(spark, *invoices):
    """Build a `Ledger` from (client, total, shipment type, date) tuples. Clients A-F have a name; N has none."""
    columns = ("client_id", "total", "shipment_type", "start_date")
    records = (
        {"invoice_id": n, **dict(zip(columns, invoice))}
        for n, invoice in enumerate(invoices)
    )
    clients = (
        {"client_id": key, "client_name": "Same Name", "start_date": "2020-01-01"}
        for key in "ABCDEF"
    )
    return Ledger.from_records(
        invoice_records(spark, *records),
        client_records(spark, *clients, {"client_id": "N"}),
    )


def parse_utc_timestamp(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def invoice_records(spark, *records):
    """Build invoice records from dicts, with dates and amounts as strings. Omitted invoice fields are null."""
    return _records(spark, "invoice_records", INVOICE_COLUMNS, records)


def client_records(spark, *records):
    return _records(spark, "client_records", CLIENT_COLUMNS, records)


def _records(spark, table_name, columns, records):
    parsers = {
        "start_date": date.fromisoformat,
        "subtotal": Decimal,
        "tax": Decimal,
        "total": Decimal,
    }

    def build_row(index, record):
        values = [
            None if record.get(c) is None else parsers.get(c, str)(record[c])
            for c in columns
        ]
        received_at = parse_utc_timestamp(record.get("received_at", "2024-01-01"))
        return (
            record.get("record_id", index),
            *values,
            record.get("source_file", "delivery"),
            received_at,
        )

    return table(
        spark,
        SCHEMAS[table_name],
        [build_row(index, record) for index, record in enumerate(records)],
    )


def collect_sorted_rows(result):
    """Collect a DataFrame or Arrow table as tuples sorted by the non-float columns, nulls last."""
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    sort_mask = [not pa.types.is_floating(dtype) for dtype in arrow_table.schema.types]
    return sorted(
        rows,
        key=lambda row: [(v is None, v) for v, is_key in zip(row, sort_mask) if is_key],
    )


def run_sql(sql, folder):
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result, sql, folder):
    expected = run_sql(sql, folder)
    assert result.columns == expected.column_names
    for row, expected_row in zip(
        collect_sorted_rows(result), collect_sorted_rows(expected), strict=True
    ):
        assert row == tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if type(v) is float else v
            for v in expected_row
        )


def get_query_plan(df, capsys, mode="simple"):
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out
