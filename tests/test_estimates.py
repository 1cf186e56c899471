"""Compare sketch-based and sample-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from ledgerflow.ingest.profiles import profile_sampled_columns
from ledgerflow.plans import estimates
from ledgerflow.queries import landing, landing_sql, quality
from ledgerflow.queries.inputs_sql import LEDGER_CTES
from tests.helpers import (
    invoice_records,
    make_landing,
    collect_sorted_rows,
    run_sql,
    table,
)


def test_approx_distinct_counts_are_within_tolerance(spark, data_root):
    folder = f"{data_root}/sf0.1"
    exact = run_sql(
        """SELECT period, count(*), count(DISTINCT client_id), count(DISTINCT invoice_id) FROM (
            SELECT *, unnest([strftime(start_date, '%Y-%m'), strftime(start_date, '%Y'), 'all']) AS period
            FROM invoice_records WHERE start_date IS NOT NULL) GROUP BY 1""",
        folder,
    )
    rows = collect_sorted_rows(quality.approx_billed_clients(spark, folder))
    for row, expected in zip(rows, collect_sorted_rows(exact), strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.03, abs=1)


def test_distinct_counts_include_empty_ids_and_exclude_nulls(spark):
    records = invoice_records(
        spark, {"client_id": "", "start_date": "2024-01-01"}, {"client_id": "undated"}
    )
    expected = [(period, 1, 1, 0) for period in ("2024", "2024-01", "all")]
    assert collect_sorted_rows(estimates.estimate_billed_clients(records)) == expected


def test_approx_percentiles_are_observed_totals_within_rank_tolerance(spark, data_root):
    folder = f"{data_root}/sf0.1"
    exact = run_sql(
        f"""WITH {LEDGER_CTES} SELECT shipment_type, year(start_date), list(total ORDER BY total)
        FROM invoices WHERE total IS NOT NULL AND start_date IS NOT NULL GROUP BY ALL""",
        folder,
    )
    rows = collect_sorted_rows(quality.approx_invoice_percentiles(spark, folder))
    for row, (*group_key, totals) in zip(rows, collect_sorted_rows(exact), strict=True):
        assert row[:3] == (*group_key, len(totals))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            lower_rank = bisect_left(totals, estimate)
            upper_rank = bisect_right(totals, estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(totals) - 0.003
                <= quantile
                <= upper_rank / len(totals) + 0.003
            )


def test_percentiles_preserve_decimal_precision(spark):
    max_total = "9999999999999999.99"
    invoices = invoice_records(
        spark, *({"total": t, "start_date": "2024-01-01"} for t in (max_total, "-0.07"))
    )
    (row,) = estimates.estimate_total_percentiles(invoices).collect()
    assert (row.p50, row.p99) == (Decimal("-0.07"), Decimal(max_total))


def test_frequent_values_include_only_values_above_threshold(spark):
    values = (
        [f"rare{n}" for n in range(8000)]
        + ["just over"] * 11
        + ["at the limit"] * 10
        + [None] * 1979
    )
    records = table(spark, "id string", [(value,) for value in values]).repartition(5)
    assert collect_sorted_rows(estimates.find_frequent_values(records, ["id"])) == [
        ("id", "just over", 11)
    ]


def test_sampled_profile_is_exact_for_small_files_and_approximate_for_large_files(
    spark, data_root
):
    folder = f"{data_root}/sf0.01"
    exact = collect_sorted_rows(run_sql(landing_sql.PROFILE_COLUMNS, folder))
    sampled = collect_sorted_rows(landing.sampled_column_profile(spark, folder))
    for row, (*key, n_rows, _, match_rate) in zip(sampled, exact, strict=True):
        assert row == (
            *key,
            min(n_rows, 500),
            pytest.approx(match_rate, abs=0.1 if n_rows > 500 else 0),
        )


def test_sampling_covers_whole_file_and_is_deterministic(spark):
    lines = ["id", *["C00001"] * 3000, *["too,long"] * 3000, *["bad"] * 7000]
    files = make_landing(spark, {"clients_sorted.csv": lines})
    first, second = (
        collect_sorted_rows(
            profile_sampled_columns(files).where("rule_name = 'client_id'")
        )
        for _ in range(2)
    )
    assert (
        first
        == second
        == [("clients_sorted.csv", 1, "client_id", 500, pytest.approx(0.3, abs=0.07))]
    )


def test_near_duplicate_files_approximate_exact_jaccard_similarity(spark, data_root):
    folder = f"{data_root}/sf0.1"
    lines_by_file = defaultdict(list)
    for name, _, line in collect_sorted_rows(
        pq.read_table(f"{folder}/landing_lines.parquet")
    ):
        if line.strip(" \t"):
            lines_by_file[name].append(line)
    line_sets = {
        name: set(lines[1:]) for name, lines in lines_by_file.items() if lines[1:]
    }
    exact = {
        (a, b): len(line_sets[a] & line_sets[b]) / len(line_sets[a] | line_sets[b])
        for a, b in combinations(sorted(line_sets), 2)
    }
    estimated = {
        (a, b): similarity
        for a, b, similarity in landing.near_duplicate_files(spark, folder).collect()
    }
    assert (
        {pair for pair, similarity in exact.items() if similarity >= 0.6}
        <= estimated.keys()
        != set()
    )
    for pair, similarity in estimated.items():
        assert exact[pair] >= 0.4
        assert similarity == pytest.approx(exact[pair], abs=0.1)
