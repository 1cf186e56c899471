"""End-to-end tests for the billing job, using input and output files on disk."""

import csv
import gzip
import json

import pytest

from ledgerflow import run_billing
from ledgerflow.cli import main
from ledgerflow.jobs import billing
from ledgerflow.queries.landing import billing_rerun
from ledgerflow.streaming.landing import LandingInvoices
from tests.awkward_data import write_tables
from tests.helpers import parse_utc_timestamp, make_landing, collect_sorted_rows

FILES = {
    "clients_b.csv": 'id,name,tier\nC00002,bo ek," gold, ""old"" "\nC00001,Late Name,silver\n',
    "clients_a.csv": "key,flag,who,since\nC00001,n,ANN O'LEE,07-Jul-2009\n",
    "invoices_a.csv": (
        "invoice_id,client_id,start_date,total,shipment_type\n"
        ",C00001,2024-01-05,1,GROUND\n"
        "INV-0000002,C00002,2024-01-05,3000000,EXPRESS\n"
        "INV-0000001,C00001,2/1/24,,2DAY\n"
        "INV-0000009,C00001,2024-01-05,1,GROUND,extra\n"
    ),
    "invoices_b.csv": "via,total,no,acct\nGROUND,99,INV-0000001,C00002\nGROUND,5,INV-0000003, C00001\n",
    "invoices_cut.csv": 'invoice_id,total\nINV-0000004,"1',
}


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, text in FILES.items():
        (landing_dir / name).write_text(text)
    return landing_dir


def read_output(output_dir, name):
    """Return an output's header and rows, reading its CSV part files in filename order."""
    files = sorted((output_dir / name).glob("*.csv"))
    parts = [list(csv.reader(file.read_text().splitlines())) for file in files]
    return [parts[0][0], *(row for part in parts for row in part[1:])]


def test_run_writes_sorted_tables_and_reports_and_is_idempotent(
    spark, landing, tmp_path, caplog
):
    output_dir = tmp_path / "output"
    run_billing(spark, str(landing), str(output_dir))
    first_run = {
        output: read_output(output_dir, output.name)
        for output in (*billing.TABLES, *billing.REPORTS)
    }

    assert first_run[billing.CLIENT_TABLE] == [
        ["client_id", "client_name", "status", "start_date", "tier"],
        ["C00001", "Ann OLee", "INACTIVE", "2009-07-07", "silver"],
        ["C00002", "Bo Ek", "", "", ' gold, "old" '],
    ]
    assert first_run[billing.MODEL_TABLE][1:] == [
        ["C00001", "Ann OLee", "INV-0000001", "2024-02-01", "99.00", "2DAY"],
        ["C00002", "Bo Ek", "INV-0000002", "2024-01-05", "3000000.00", "EXPRESS"],
        [" C00001", "", "INV-0000003", "", "5.00", "GROUND"],
        ["C00001", "Ann OLee", "", "2024-01-05", "1.00", "GROUND"],
    ]
    assert first_run[billing.SAVINGS_REPORT][1:] == [
        ["C00002", "Bo Ek", "3000000.00", "2400000.000", "600000.000", "20.0"],
        ["C00001", "Ann OLee", "100.00", "50.300", "49.700", "49.7"],
    ]
    assert (
        first_run[billing.SAVINGS_OVER_AMOUNT_REPORT]
        == first_run[billing.SAVINGS_REPORT][:2]
    )
    assert (
        first_run[billing.SAVINGS_OVER_PERCENT_REPORT]
        == first_run[billing.SAVINGS_REPORT][:1]
    )
    assert (
        "invoices: read 2 files with 5 rows; skipped 1 unreadable files and 1 over-long"
        in caplog.text
    )
    assert read_output(output_dir, billing.INTAKE_REPORT)[-1][:3] == [
        "invoices_cut.csv",
        "invoices",
        "unreadable",
    ]

    note_path = output_dir / "Analysis" / "note.txt"
    note_path.write_text("keep me")
    run_billing(spark, str(landing), str(output_dir))
    assert {
        output: read_output(output_dir, output.name) for output in first_run
    } == first_run
    assert note_path.read_text() == "keep me"


def test_bills_valid_files_using_per_file_headers_and_skips_corrupt_files(
    spark, tmp_path, as_if_large
):
    # Synthetic gzip payload, truncated below to simulate an incomplete upload.
    compressed = gzip.compress(
        b"invoice_id,total\n" + b"".join(b"Z%d,1\n" % n for n in range(50_000))
    )
    contents = {
        "_invoices_a.csv": b"invoice_id,total\nA,1\n",
        "invoices_2024-01-01T10:30.csv": b"invoice_id,total\nB,2\n",
        "invoices_x.csv": b"invoice_id,tax,total\nD,1,100\n",
        "invoices_x.csv.piece-1": b"invoice_id,total,tax\nC,200,2\n",
        "invoices_half.csv.gz": compressed[: len(compressed) // 2],
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    run_billing(spark, str(tmp_path), f"{tmp_path}/out")
    model_rows = read_output(tmp_path / "out", billing.MODEL_TABLE.name)[1:]
    assert [(row[2], float(row[4])) for row in model_rows] == [
        ("A", 1),
        ("B", 2),
        ("C", 200),
        ("D", 100),
    ]


@pytest.mark.slow
def test_rerun_ingests_file_arriving_exactly_at_first_run_cutoff(spark, tmp_path):
    files = [
        ("invoices_b.csv", parse_utc_timestamp("2025-06-30T23:59:59")),
        ("invoices_a.csv", parse_utc_timestamp("2025-07-01")),
    ]
    lines_by_file = {
        "invoices_b.csv": ["invoice_id,total", "I,1"],
        "invoices_a.csv": ["invoice_id,total", "I,10"],
    }
    write_tables(
        tmp_path,
        landing_files=files,
        landing_lines=collect_sorted_rows(make_landing(spark, lines_by_file).lines),
    )
    totals_df = billing_rerun(spark, str(tmp_path)).where(
        f"output_name = '{billing.INVOICE_TABLE.name}'"
    )
    assert collect_sorted_rows(totals_df.select("run_no", "n_rows", "amount")) == [
        (1, 1, 1),
        (2, 1, 10),
    ]


def test_empty_landing_dir_produces_header_only_outputs(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    run_billing(spark, str(tmp_path / "landing"), str(tmp_path))
    for output in (*billing.TABLES, *billing.REPORTS):
        (header,) = read_output(tmp_path, output.name)
        assert "client_id" in header


def test_run_quarantine_and_stream_commands_apply_policy_consistently(
    spark, landing, tmp_path, configure
):
    configure({"spark.sql.session.timeZone": "UTC"})
    policy = {
        "period": ["2024-02-01", "2024-02-29"],
        "rates": {"GROUND": 0.25},
        "reroutes": {"2DAY": "GROUND"},
        "top_count": 1,
        "trim_codes": True,
        "extra_date_forms": ["<D>[.]<M>[.]<Y>"],
    }
    (landing / "invoices_c.csv").write_text(
        'no,memo,total,on\nINV-0000007,"two\nlines",7,9.1.2024\n'
    )
    (tmp_path / "policy.json").write_text(json.dumps(policy))
    for command in (["run"], ["quarantine"], ["stream", "landing-invoices"]):
        main(
            [
                *command,
                str(landing),
                str(tmp_path),
                "--policy",
                str(tmp_path / "policy.json"),
            ]
        )

    invoices = read_output(tmp_path, billing.INVOICE_TABLE.name)[1:]
    streamed_rows = collect_sorted_rows(
        LandingInvoices(spark, str(landing), str(tmp_path)).result().drop("n_files")
    )
    assert [
        ["" if value is None else str(value) for value in row] for row in streamed_rows
    ] == invoices
    quarantined_df = spark.read.parquet(f"{tmp_path}/Quarantine/Lines").select(
        "file_path", "line_no"
    )
    assert collect_sorted_rows(quarantined_df) == [("invoices_a.csv", 5)]
    assert read_output(tmp_path, billing.SAVINGS_OVER_PERCENT_REPORT.name)[1:] == [
        ["C00001", "Ann OLee", "105.00", "26.2500", "78.7500", "75.0"]
    ]
    assert ["INV-0000007", "", "2024-01-09", "", "", "7.00", ""] in invoices
    assert [
        row[2] for row in read_output(tmp_path, billing.GROWTH_REPORT.name)[1:]
    ] == ["2024-02"]
    assert [
        row[0] for row in read_output(tmp_path, billing.TOP_CLIENTS_REPORT.name)[1:]
    ] == ["C00002"]
