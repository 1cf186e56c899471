import bz2
import gzip
from functools import partial

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem

from ledgerflow.ingest.intake import (
    explode_cells,
    build_file_report,
    classify_files,
    scan_landing,
)
from ledgerflow.ingest.rules import plain_shape
from ledgerflow.sources import files as file_reading
from ledgerflow.sources.landing import read_folder
from ledgerflow.sources.restore import restore_folder
from tests.helpers import make_landing, collect_sorted_rows


def test_files_are_routed_by_name_and_unreadable_files_report_a_reason(spark, tmp_path):
    folder = tmp_path / "landing [1] 50%"
    (folder / "day=1").mkdir(parents=True)
    large_gzip = gzip.compress(b"\n".join(b"%d" % n for n in range(50_000)))
    # The corrupt files are synthetic test data.
    cases = {
        "old_clients_1.csv.bak": (b"a\n1\n", None),
        "clients_invoices_1.csv": (b"a\n", None),
        "_invoices_10:30.csv": (b"a\n1\n", None),
        ".invoices_zipped.csv.gz": (large_gzip, None),
        "invoices_zipped.csv.bz2": (bz2.compress(b"a\n1"), None),
        "invoices_broken.csv.gz": (b"not gzip", "damaged gzip data"),
        "invoices_half.csv.gz": (
            large_gzip[: len(large_gzip) // 2],
            "damaged gzip data",
        ),
        "invoices_cut.csv": (b'a,b\n1,"cut of', "unclosed quote"),
        "invoices_empty.csv": (b"", "empty"),
        "invoices_latin.csv": ("a\nZoë\n".encode("latin-1"), "not UTF-8"),
    }
    for name, (content, _) in cases.items():
        (folder / name).write_bytes(content)
    for name in ("Clients_1.csv", "day=1/invoices_1.csv"):
        (folder / name).write_text("a\n1\n")

    landing = read_folder(spark, str(folder))
    report = build_file_report(scan_landing(landing, plain_shape)).select(
        "file_path", "file_state", "reason"
    )
    expected_states = [
        (name, "unreadable" if reason else "read", reason)
        for name, (_, reason) in cases.items()
    ]
    assert collect_sorted_rows(report) == sorted(expected_states)
    routes = {
        name: (feed, n_lines)
        for name, feed, n_lines, _ in collect_sorted_rows(classify_files(landing))
    }
    assert routes.keys() == {*cases, "Clients_1.csv"} and routes["Clients_1.csv"] == (
        None,
        0,
    )
    assert routes["clients_invoices_1.csv"] == ("clients", 1)
    assert routes[".invoices_zipped.csv.gz"] == ("invoices", 50_000)
    assert routes["invoices_half.csv.gz"] == ("invoices", 0)


def test_storage_error_is_not_treated_as_file_corruption():
    class FailingFileSystem(pa.BufferReader):
        def open_input_stream(self, path, compression):
            return self

        def readinto(self, buffer):
            raise OSError("connection reset")

    with pytest.raises(Exception, match="connection reset"):
        file_reading.can_decompress(FailingFileSystem(b""), "invoices_1.csv.gz", "gzip")


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "clients_a.csv").write_bytes(
        b'\xef\xbb\xbfx,y\r\n"1,1",NA\r\n\r\n2\r\n3,3,\r\n'
    )
    (tmp_path / "clients_b.csv").write_bytes(b"\n y \n NA")
    (tmp_path / "clients_c.csv").write_bytes(b"z\r1\r")
    (tmp_path / "clients_d.csv").write_bytes(b'z\r\n"1\r\n2\n3\r4"\r\n5\r\n')
    intake = scan_landing(read_folder(spark, str(tmp_path)), plain_shape)
    assert collect_sorted_rows(explode_cells(intake.rows()).drop("feed")) == [
        ("clients_a.csv", 2, 1, "x", "1,1"),
        ("clients_a.csv", 2, 2, "y", None),
        ("clients_a.csv", 4, 1, "x", "2"),
        ("clients_a.csv", 4, 2, "y", None),
        ("clients_b.csv", 3, 1, " y ", " NA"),
        ("clients_c.csv", 2, 1, "z", "1"),
        ("clients_d.csv", 2, 1, "z", "1\r\n2\n3\r4"),
        ("clients_d.csv", 5, 1, "z", "5"),
    ]
    counts = build_file_report(intake).select(
        "file_path", "n_rows", "n_short", "n_too_long"
    )
    assert collect_sorted_rows(counts)[:2] == [
        ("clients_a.csv", 2, 1, 1),
        ("clients_b.csv", 1, 0, 0),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure({file_reading.RANGE_SETTING: "1001"})
    line_counts = {"invoices_large.csv": 5000, "invoices_small.csv": 30}
    for name, n_lines in line_counts.items():
        (tmp_path / name).write_text("".join(f"{n}\n" for n in range(1, n_lines + 1)))
    expected = [
        (name, n, str(n))
        for name, n_lines in line_counts.items()
        for n in range(1, n_lines + 1)
    ]
    assert (
        collect_sorted_rows(read_folder(spark, str(tmp_path)).lines.drop("feed"))
        == expected
    )


def test_byte_ranges_of_any_size_read_each_line_exactly_once(tmp_path):
    lines = [b"", b"a", b"", b"", b"longer line", b"bc"]
    for ending in (b"", b"\n"):
        (tmp_path / "file").write_bytes(b"\n".join(lines) + ending)
        file_size = (tmp_path / "file").stat().st_size
        for range_size in range(1, file_size + 2):
            read_range = partial(
                file_reading.lines_in_range,
                LocalFileSystem(),
                f"{tmp_path}/file",
                size=range_size,
            )
            assert [
                line
                for start in range(0, file_size, range_size)
                for line in read_range(start)
            ] == lines


def test_multiline_records_of_any_length_are_joined_without_masking_malformed_quotes(
    spark,
):
    files = {
        "invoices_memo.csv": [
            "a,b",
            '1,"one',
            "",
            'two ""2""","x',
            'y"',
            '"p',
            'q",3',
            "4,5",
        ],
        "invoices_long.csv": ["a", '"first', *["more"] * 5_000, 'last"'],
        "invoices_cut.csv": ["a", '"one', 'two"', '"cut'],
        "invoices_cut_twice.csv": ["a,b", '1,"cut', '2,"cut'],
        "invoices_reversed.csv": ["a,b", 'closed",1', '2,"opened'],
        "invoices_stray.csv": ["a", '12" pipe', "x", "y", "z", '3" valve'],
    }
    landing = make_landing(spark, files).whole_records()
    memo_df = landing.lines.where("file_path = 'invoices_memo.csv'").select(
        "line_no", "line"
    )
    assert collect_sorted_rows(memo_df) == [
        (1, "a,b"),
        (2, '1,"one\n\ntwo ""2""","x\ny"'),
        (6, '"p\nq",3'),
        (8, "4,5"),
    ]
    readable_df = (
        classify_files(landing)
        .where("file_state = 'read'")
        .select("file_path", "n_lines")
    )
    assert collect_sorted_rows(readable_df) == [
        ("invoices_long.csv", 2),
        ("invoices_memo.csv", 4),
    ]


def test_restore_folder_preserves_file_names_and_contents(spark, tmp_path, as_if_large):
    files = {
        "invoices_large 100% [a+b].csv": [f"line {n}" for n in range(900)],
        "invoices_small.csv": ["a,b", "", ' é ,"x"'],
        ".invoices_hidden 10:30.csv.gz": ["a"],
        "invoices_empty.csv": [],
    }
    archive = make_landing(spark, files)
    restore_folder(archive, str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == files.keys()
    assert (tmp_path / "invoices_small.csv").read_text(
        encoding="utf-8"
    ) == 'a,b\n\n é ,"x"\n'
    assert collect_sorted_rows(
        read_folder(spark, str(tmp_path)).lines.drop("feed")
    ) == collect_sorted_rows(archive.lines)
