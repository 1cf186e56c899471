"""Test each column role inference rule against a handwritten input file."""

from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest

from ledgerflow.ingest.amount_columns import infer_amount_columns
from ledgerflow.ingest.free_dates import parse_free_form_dates
from ledgerflow.ingest.inference import explode_column_roles, infer_layouts
from ledgerflow.ingest.intake import scan_landing
from ledgerflow.ingest.loading import LoadedFeeds
from ledgerflow.ingest.rules import plain_shape
from ledgerflow.ingest.standardize import get_rejected_lines, standardize
from ledgerflow.policy import Policy
from ledgerflow.queries.landing import redate_invoices
from tests.awkward_data import write_tables
from tests.helpers import make_landing, collect_sorted_rows

FILES = {
    "clients_80.csv": ["id", *["C00001"] * 8, "NA", "NA"],
    "clients_90.csv": ["id", *["C00001"] * 9, "bad"],
    "clients_headed.csv": ["client_id", *["C00001"] * 9, "bad"],
    "clients_dates_40.csv": ["day", *["1/2/2024"] * 4, *["TBD"] * 6],
    "clients_dates_50.csv": ["day", *["1/2/2024"] * 5, *["TBD"] * 5],
    "clients_id_first.csv": ["id,state", *["C00001,y"] * 8, "bad,?", "C00002,?"],
    "clients_id_last.csv": ["state,id", *["y,C00001"] * 8, "?,bad", "?,C00002"],
    "clients_cascade.csv": [
        "a,b,c,d",
        *["A B,A B,A B,A B"] * 16,
        *["x,x,x,x"] * 4,
        *["A B,x,x,x"] * 3,
        *["A B,A B,x,x"] * 3,
        *["A B,A B,A B,x"] * 3,
    ],
    "clients_own_names.csv": [
        "id,name",
        "C00000,X",
        *(f"C0000{n},ann {'b' * n}" for n in range(1, 10)),
    ],
    "clients_rivals.csv": [
        "attn,client_name,opened,due",
        "Front Desk,ACME LLC,1/2/2024,3/4/2024",
    ],
    "clients_freed_name.csv": ["early,client_id,late", "C00001,Ann Lee,C00002"],
    "clients_unfired.csv": ["client_name,status", " lower case ,y", "x,maybe"],
    "clients_header_only.csv": ["client_id,tier,tier"],
    "invoices_padded.csv": [
        "no,acct,via,total,Tax",
        " INV-0000001, C00001, GROUND ,12.345,1",
    ],
}


@pytest.fixture(scope="module")
def found(spark):
    landing = make_landing(spark, FILES)
    layouts = infer_layouts(scan_landing(landing))

    def collect_by_file(rows):
        rows = sorted(rows.collect(), key=lambda row: row[:2])
        return {name: [row for row in rows if row.file_path == name] for name in FILES}

    return SimpleNamespace(
        columns=collect_by_file(explode_column_roles(layouts)),
        clients=collect_by_file(standardize(landing, layouts, "clients")),
        invoices=collect_by_file(standardize(landing, layouts, "invoices")),
        trimmed=collect_by_file(
            standardize(landing, layouts, "invoices", Policy(trim_codes=True))
        ),
        rejected=collect_by_file(get_rejected_lines(landing, layouts)),
    )


def roles(results, file_name):
    return [column.column_role for column in results.columns[file_name]]


def test_match_rate_must_exceed_threshold_and_counts_nulls_as_mismatches(found):
    assert (
        roles(found, "clients_80.csv") == roles(found, "clients_dates_40.csv") == [None]
    )
    assert roles(found, "clients_90.csv") == ["client_id"]
    start_dates = [row.start_date for row in found.clients["clients_dates_50.csv"]]
    assert start_dates == [date(2024, 1, 2)] * 5 + [None] * 5


def test_id_column_is_validated_only_when_inferred(found):
    assert [row[1:] for row in found.rejected["clients_90.csv"]] == [
        (11, "clients", "client_id", 1, "bad")
    ]
    assert found.clients["clients_headed.csv"][-1].client_id == "bad"


def test_inference_excludes_rows_rejected_by_earlier_columns(found):
    assert roles(found, "clients_id_first.csv") == ["client_id", "status"]
    assert roles(found, "clients_id_last.csv") == [None, "client_id"]


def test_row_rejections_cascade_across_columns(found):
    columns = found.columns["clients_cascade.csv"]
    counts = [(column.fired, column.n_tested, column.n_dropped) for column in columns]
    assert counts == [
        ("client_name", n, dropped)
        for n, dropped in [(29, 4), (25, 3), (22, 3), (19, 3)]
    ]


def test_names_stay_aligned_with_ids_after_invalid_row_is_dropped(found):
    names = {
        row.client_id: row.client_name for row in found.clients["clients_own_names.csv"]
    }
    assert names == {f"C0000{n}": f"Ann B{'b' * (n - 1)}" for n in range(1, 10)}


def test_role_assignment_prefers_matching_header_then_leftmost_column(found):
    assert roles(found, "clients_rivals.csv") == [
        None,
        "client_name",
        "start_date",
        None,
    ]
    assert roles(found, "clients_header_only.csv") == ["client_id", "tier", None]


def test_id_role_becomes_available_after_its_column_is_reclassified(found):
    assert roles(found, "clients_freed_name.csv") == [None, "client_name", "client_id"]


def test_column_is_not_normalized_when_its_rule_does_not_fire(found):
    rows = found.clients["clients_unfired.csv"]
    assert [(row.client_name, row.status) for row in rows] == [
        (" lower case ", "y"),
        ("x", "maybe"),
    ]


def test_code_trimming_is_opt_in_and_amounts_require_exact_header(found):
    date_and_amounts = (None, None, None, Decimal("12.35"))
    assert found.invoices["invoices_padded.csv"][0][2:] == (
        " INV-0000001",
        " C00001",
        *date_and_amounts,
        " GROUND ",
    )
    assert found.trimmed["invoices_padded.csv"][0][2:] == (
        "INV-0000001",
        "C00001",
        *date_and_amounts,
        "GROUND",
    )


def test_every_data_line_is_either_accepted_or_rejected(found):
    for name, lines in FILES.items():
        rows = found.clients[name] + found.invoices[name] + found.rejected[name]
        assert sorted(row.line_no for row in rows) == list(range(2, len(lines) + 1))


def test_free_form_dates_infer_day_month_order_per_column(spark):
    free_form_cases = {
        '"Monday, 25 December 2023"': "2023-12-25",
        "3rd of Sept. 2024": "2024-09-03",
        '"March 1st, 2024 at 3:15 PM"': "2024-03-01",
        "20240131": "2024-01-31",
        "2024.1.31": "2024-01-31",
        "2024-01-01T23:30:00-05:00": "2024-01-02",
        "3.4.24": "2024-04-03",
        "45321": "2024-01-30",
    }
    files = {
        "invoices_uk.csv": [
            "day",
            "03/04/2024",
            "25/12/2024",
            "31/01/2024",
            "12/13/2024",
            "30/02/2024",
        ],
        "invoices_us.csv": ["day,zip", "03/04/2024,45321", "TBD,45322"],
        "invoices_words.csv": ["day", *free_form_cases],
        "invoices_memo.csv": ["memo", "1/2/2024", "call", "back"],
    }
    rows = sorted(
        parse_free_form_dates(
            scan_landing(make_landing(spark, files), plain_shape)
        ).collect()
    )
    assert [
        (str(row.start_date), row.reading, row.is_guess, row.is_new) for row in rows[:7]
    ] == [
        ("2024-04-03", "day_first", True, True),
        ("2024-12-25", "day_first", False, True),
        ("2024-01-31", "day_first", False, True),
        ("2024-12-13", "month_first", False, False),
        ("None", None, False, False),
        ("2024-03-04", "month_first", True, False),
        ("None", None, False, False),
    ]
    assert [str(row.start_date) for row in rows[7:]] == list(free_form_cases.values())


def test_redate_invoices_applies_per_file_date_convention(spark, tmp_path):
    files = {
        # The only day above 12 is in a row rejected for its ID, but it still triggers day-first parsing.
        "_invoices_uk 10:30.csv": [
            "no,day",
            *["INV-0000001,03/04/2024"] * 5,
            "bad,25/12/2024",
        ],
        "invoices_us.csv": ["invoice_id,day", "2,03/04/2024", "3,TBD"],
        ".invoices_words.csv": [
            "invoice_id,memo,day",
            '4,"a',
            'b",5 March 2024',
            "5,,30 February 2024",
        ],
        "invoices_two.csv": [
            "invoice_id,issued,due",
            "6,1.2.2024,2024-03-01",
            ",,2024-03-02",
        ],
    }
    archive = make_landing(spark, files)
    write_tables(
        tmp_path,
        branch_files=collect_sorted_rows(archive.files),
        branch_lines=collect_sorted_rows(archive.lines),
    )
    redated_df = redate_invoices(spark, str(tmp_path), f"{tmp_path}/out")
    dates_df = redated_df.selectExpr(
        "invoice_id", "string(start_date)", "string(default_date)", "outcome"
    )
    assert collect_sorted_rows(dates_df) == [
        ("2", "2024-03-04", "2024-03-04", "same"),
        ("3", None, None, "same"),
        ("4", "2024-03-05", None, "found"),
        ("5", None, None, "same"),
        ("6", "2024-02-01", "2024-03-01", "moved"),
        ("INV-0000001", "2024-04-03", "2024-03-04", "moved"),
        (None, None, "2024-03-02", "lost"),
    ]
    output_csv = "".join(
        part.read_text()
        for part in tmp_path.glob("out/Outputs/Clients_Invoices_Model/*.csv")
    )
    assert "INV-0000001,2024-04-03" in output_csv


def test_amount_columns_are_inferred_when_subtotal_plus_tax_equals_total(spark):
    files = {
        "invoices_100.csv": [
            "gross,vat,net",
            "110,10,100",
            "-11,-1,-10",
            "1,2,3,too long",
        ],
        "invoices_80.csv": ["a,b,c", *["100,10,110"] * 4, "5,5,10"],
        "invoices_90.csv": [
            "id,a,b,c,total",
            *["C00001,9,1,10,10"] * 8,
            "bad,9,1,10,",
            "C00002,,,7,",
        ],
        "invoices_header.csv": ["a,b,c"],
        "invoices_tied.csv": ["a,b,c", "5,0,5"],
    }
    assert collect_sorted_rows(
        infer_amount_columns(LoadedFeeds.load(make_landing(spark, files)))
    ) == [
        ("invoices_100.csv", 2, 2, 3, 2, 1, 99),
        ("invoices_80.csv", 5, 4, None, None, None, 0),
        ("invoices_90.csv", 10, 9, 2, 3, 4, 7),
        ("invoices_header.csv", 0, 0, None, None, None, 0),
        ("invoices_tied.csv", 1, 1, 1, 2, 3, 5),
    ]
