"""Generate a small dataset with many edge cases that are rare in real data.

All of the data, including the malformed text, is synthetic.
"""

import csv
import io
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pyarrow.parquet as pq

from ledgerflow.sources.tables import SCHEMAS
from tests.helpers import make_arrow_table, parse_utc_timestamp

VALID_VALUES = {
    "client_id": [f"C{n:05}" for n in range(12)],
    "invoice_id": [f"INV-{n:07}" for n in range(150)],
    "client_name": [
        "o'dral kes-VIN",
        "ACME LLC",
        "Mira Vale",
        "Mira Vales",
        "Mira Bales",
        "- '",
        "Tor Ek",
    ],
    "status": ["active", "INACTIVE", "Y", "n"],
    "start_date": [
        "2024-1-5",
        "2024-12-31T23:30:00-05:00",
        "2025-01-01 00:10:00.5+05:30",
        "2/29/2024",
        "5/6/69",
        "2025/3/4 1:2:3",
        "2025/12/31",
        "7-JUL-2024",
        "31-oct-25",
        "Mar 3, 2025",
        "03-04-2024",
    ],
    "tier": ["gold", ' "silver", mostly ', "bronze", " "],
    "total": ["100", "-50.005", "1e6", ".5", "7.", "+3.14159", "2500000"],
    "shipment_type": ["2DAY", "GROUND", "FREIGHT", "EXPRESS"],
    "currency": ["USD", "USD", "USD", "usd"],
}
INVALID_VALUES = [
    "",
    "NA",
    " NA",
    "#N/A N/A",
    "x",
    "c00001",
    "$5",
    "1,234.50",
    "2/29/2023",
    "Zoë Vale",
    "ground",
    "#",
]
PADDING = [""] * 9 + [" ", "\t", "\xa0", "\u3000"]

_FILE_NAMES = [
    "clients_[1] (a+b) 100%.csv",
    "_clients_hidden.csv",
    "Zürich_invoices_10:30.csv",
    "invoices_{a,b}*.csv",
    "invoices_plain.csv.gz",
    "invoices_x.csv.piece-1",
    "old_clients_1.csv.bak",
    "clients_invoices_1.csv",
    "Clients_1.csv",
    "archive/invoices_1.csv",
    "../invoices_outside.csv",
    *(f"{feed}_{n}.csv" for feed in ("clients", "invoices") for n in range(14)),
]
_FIXED_FILES = {
    "invoices_empty.csv": [],
    "invoices_blank.csv": ["", " \t"],
    "invoices_header.csv": ["", "invoice_id,total"],
    "clients_cut.csv": ["id,name", "C00001,Lost Row", 'C00002,"Cut of'],
    "invoices_0 breaks.csv": [
        'invoice_id,"deliver',
        'to",total',
        'INV-0000001,"one\r\nrow",1',
        'INV-0000002,"three\r',
        "",
        '""rows""",2',
        'INV-0000003,"lone\rreturn",3',
    ],
    "invoices_inches.csv": ["memo,total", '12" pipe,1', '3" valve,2'],
    "clients_one.csv": ["client_id", "client_id", "NULL", ",", "\xa0"],
}


def write_edge_case_data(folder, seed=0):
    rng = Random(seed)
    landing = _generate_landing_tables(rng)
    branches = {
        f"branch_{name}": landing[f"landing_{name}"] for name in ("files", "lines")
    }
    write_tables(
        folder, **landing, **branches, **_generate_export_tables(rng), **_records(rng)
    )


def write_tables(folder, **tables):
    """Write every source table to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), f"{folder}/{name}.parquet"
        )


def _generate_text(rng, field, error_rate=0.15):
    value = rng.choice(
        INVALID_VALUES if rng.random() < error_rate else VALID_VALUES[field]
    )
    return rng.choice(PADDING) + value + rng.choice(PADDING)


def _generate_timestamp(rng):
    boundaries = [
        "2024-02-29T12:00",
        "2025-07-01",
        "2025-06-30T23:59:59.999999",
        "2026-01-01",
        "2025-12-31T23:00",
    ]
    return parse_utc_timestamp(rng.choice(boundaries)) + timedelta(
        days=rng.choice([0, 0, 0, -200, -31, 1, 45])
    )


def _generate_csv_lines(rng, file_name):
    fields = [
        "client_id",
        "start_date",
        *rng.choices(list(VALID_VALUES), k=rng.randint(0, 3)),
    ]
    is_client_file = "clients_" in file_name
    fields += (
        ["client_name", "status", "tier"]
        if is_client_file
        else ["invoice_id", "total", "shipment_type"]
    )
    rng.shuffle(fields)
    error_rates = [rng.choice([0, 0, 0.1, 0.2, 0.6]) for _ in fields]
    rows = [
        [
            rng.choice(
                [field, field, field, "other", "", rng.choice(list(VALID_VALUES))]
            )
            for field in fields
        ]
    ]
    for _ in range(rng.choice([1, 5, 10, 10, 20, 40])):
        row = [
            _generate_text(rng, field, error_rate)
            for field, error_rate in zip(fields, error_rates)
        ]
        rows.append(rng.choice([row] * 20 + [row[:-2], [*row, ""], []]))
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, lineterminator="\n", quoting=quoting).writerows(rows)
    return buffer.getvalue().split("\n")[:-1]


def _generate_landing_tables(rng):
    files = {
        name: _generate_csv_lines(rng, name) for name in _FILE_NAMES
    } | _FIXED_FILES
    lines = [
        ("invoices_unlisted.csv", 1, "invoice_id"),
        ("invoices_unlisted.csv", 2, "INV-UNLISTD"),
    ]
    for name, file_lines in files.items():
        start, step = rng.choice([(1, 1), (1, 1), (0, 1), (-3, 2), (5, 10**10)])
        lines += [
            (name, start + step * index, line) for index, line in enumerate(file_lines)
        ]
    rng.shuffle(lines)
    labels = [
        (name, n, rng.choice([None, *VALID_VALUES]))
        for name in files
        for n in (1, 2, 2, 99)
    ]
    listing = [(name, _generate_timestamp(rng)) for name in files]
    return {"landing_files": listing, "landing_lines": lines, "column_labels": labels}


def _generate_export_tables(rng):
    def generate_rows(n_rows, *fields):
        return [
            (
                row_id,
                *(
                    None if rng.random() < 0.15 else _generate_text(rng, field)
                    for field in fields
                ),
            )
            for row_id in rng.sample(range(-50, 500), n_rows)
        ]

    client_fields = ("client_id", "client_name")
    invoice_fields = (
        "invoice_id",
        *client_fields,
        "start_date",
        "total",
        "total",
        "total",
        "shipment_type",
    )
    return {
        "client_export_v1": generate_rows(20, *client_fields, "status", "start_date"),
        "client_export_v2": generate_rows(30, *client_fields, "tier", "start_date"),
        "client_export_v3": generate_rows(
            20, *client_fields, "status", "start_date", "currency"
        ),
        "invoice_export": generate_rows(200, *invoice_fields, "currency", "tier"),
    }


def _records(rng):
    def generate_rows(n_rows, *column_values):
        return [
            (
                record_id,
                *map(rng.choice, column_values),
                rng.choice("abc"),
                _generate_timestamp(rng),
            )
            for record_id in rng.sample(range(-(10**12), 10**12), n_rows)
        ]

    def add_nulls(values, values_per_null=4):
        return [*values, *[None] * (len(values) // values_per_null)]

    client_ids = [
        *VALID_VALUES["client_id"],
        *["C00003"] * 8,
        " C00001",
        "c00002",
        "",
        "\U0001f4e6",
        "\uff21",
        None,
    ]
    boundaries = [
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2025, 12, 31),
        date(2026, 1, 1),
        date(1970, 1, 1),
    ]
    day_offsets = (0, 0, 1, 7, 8, 30, 31, 61, 89, 90, 365, 500, 600)
    dates = boundaries + [
        date(2024, 3, 1) + timedelta(days=offset) for offset in day_offsets
    ]
    amounts = [
        *["100"] * 9,
        "0",
        "-0.50",
        "-100",
        "1000",
        "1000.01",
        "2500000",
        "-2000000",
        "9" * 16 + ".99",
    ]
    amounts = add_nulls([Decimal(amount) for amount in amounts])
    types = add_nulls(
        [*VALID_VALUES["shipment_type"], *["GROUND"] * 4, " GROUND", "", "COURIER"]
    )
    invoice_ids = (
        [f"INV-{n:07}" for n in range(300)]
        + ["PENDING"] * 120
        + [None] * 30
        + ["", " "]
    )
    names = add_nulls(
        [*VALID_VALUES["client_name"], "", 'Ann, "Annie"\nLee '], values_per_null=1
    )
    statuses = add_nulls(["ACTIVE", "INACTIVE", "active", ""], 2)
    tiers = add_nulls(["gold", "gold ", ""], 1)
    rate_rules = [
        ("chain", "EXPRESS", "2DAY", Decimal("9.99")),
        ("chain", "2DAY", "GROUND", Decimal("0.55")),
        ("chain", "GROUND", None, None),
        ("free", "GROUND", "GROUND", Decimal(0)),
        ("free", "", "RAIL", Decimal("0.5")),
        ("unused", "RAIL", None, None),
    ]
    return {
        "client_records": generate_rows(
            60, client_ids[2:], names, statuses, add_nulls(dates), tiers
        ),
        "invoice_records": generate_rows(
            900,
            invoice_ids,
            client_ids,
            add_nulls(dates),
            amounts,
            amounts,
            amounts,
            types,
        ),
        "rate_scenarios": rate_rules,
    }
