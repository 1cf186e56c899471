"""Edge-case tests for audits and additional reports, with hand-calculated expected values."""

from datetime import date
from decimal import Decimal

from ledgerflow import Ledger, Period
from ledgerflow.ingest.exports import currency_exposure
from ledgerflow.ingest.inference import infer_layouts
from ledgerflow.ingest.intake import scan_landing
from ledgerflow.ingest.profiles import build_file_scorecard
from ledgerflow.plans import (
    anomalies,
    audits,
    breakdowns,
    clients,
    growth,
    pricing,
    rankings,
)
from ledgerflow.plans.statements import client_statements
from ledgerflow.sources.tables import SCHEMAS
from tests.helpers import (
    client_records,
    parse_utc_timestamp,
    invoice_records,
    make_landing,
    make_ledger,
    collect_sorted_rows,
    table,
)

QUARTER = Period(date(2024, 1, 1), date(2024, 3, 31))


def billed(spark, *invoices):
    """Build a ledger from (client, total, date) tuples."""
    return make_ledger(
        spark, *((client, total, None, day) for client, total, day in invoices)
    )


def records(factory, spark, columns, *rows):
    return factory(spark, *(dict(zip(columns.split(), row)) for row in rows))


def test_statement_rolling_total_covers_full_current_day_and_previous_89_days(spark):
    days = ("2024-01-01", "2024-03-30", "2024-03-31", "2024-03-31", "2025-01-01")
    ledger = billed(spark, *zip("AAAAA", (1, 10, 100, 1000, None), days))
    assert collect_sorted_rows(
        client_statements(ledger.invoices).select(
            "entry_no", "balance", "total_90_days"
        )
    ) == [
        (1, 1, 1),
        (2, 11, 11),
        (3, 111, 1110),
        (4, 1111, 1110),
        (5, 1111, 0),
    ]


def test_duplicate_charges_are_flagged_up_to_seven_days_apart(spark):
    charges = [("A", 5, f"2024-01-{day}") for day in ("01", "08", "16")] + [
        ("A", -5, "2024-01-01")
    ] * 2
    duplicates_df = anomalies.find_duplicate_charges(
        billed(spark, *charges, ("B", 5, "2024-01-02")).invoices
    )
    assert collect_sorted_rows(
        duplicates_df.select("invoice_id", "previous_invoice_id", "days_apart")
    ) == [("1", "0", 7)]


def test_outlier_exceeds_ten_times_lower_median_of_at_least_ten_invoices(spark):
    totals = {"A": [1, 1, 1, 1, 2, 3, 3, 3, 20, "20.01"], "B": [*[1] * 8, 999]}
    ledger = make_ledger(
        spark,
        *((client, total, "2DAY") for client in totals for total in totals[client]),
    )
    outliers_df = anomalies.find_outliers(ledger.invoices).select(
        "total", "median_total", "n_invoices"
    )
    assert collect_sorted_rows(outliers_df) == [(Decimal("20.01"), 2, 10)]


def test_abc_class_changes_when_preceding_cumulative_share_reaches_threshold(spark):
    for totals, classes in (((80, 15, 5), "ABC"), (("79.99", 15, "5.01"), "AAB")):
        shares_df = rankings.revenue_concentration(
            make_ledger(spark, *zip("ABC", totals))
        )
        assert collect_sorted_rows(shares_df.select("client_id", "abc_class")) == list(
            zip("ABC", classes)
        )


def test_scenario_rerouting_is_not_transitive(spark):
    steps = [("X", "Y", "9"), ("Y", "Z", "0.5"), ("Z", None, "0")]
    rules = [
        ("chain", shipment_type, target_type, Decimal(rate))
        for shipment_type, target_type, rate in steps
    ]
    ledger = make_ledger(spark, ("A", 100, "X"), ("A", 10, "Y"), ("A", 1, "other"))
    priced_df = pricing.price_scenarios(
        ledger, table(spark, SCHEMAS["rate_scenarios"], rules)
    )
    assert collect_sorted_rows(priced_df) == [("chain", "A", 111, 51, 60)]


def test_tier_is_effective_from_received_date(spark):
    changes = [
        ("A", "silver", "2024-01-10T23:59:59"),
        ("A", None, "2024-01-11"),
        ("A", "gold", "2024-01-12"),
    ]
    tiers_df = records(client_records, spark, "client_id tier received_at", *changes)
    ledger = billed(spark, *(("A", 10**n, f"2024-01-{9 + n:02}") for n in range(4)))
    revenue_df = growth.revenue_by_tier_as_of(ledger.invoices, tiers_df).select(
        "tier", "total"
    )
    assert collect_sorted_rows(revenue_df) == [
        ("gold", 1000),
        ("silver", 110),
        (None, 1),
    ]


def test_calendar_growth_fills_missing_months_and_compares_year_over_year(spark):
    ledger = billed(
        spark, ("A", 7, "2023-12-31"), ("A", 10, "2024-01-01"), ("A", 15, "2025-01-31")
    )
    months = collect_sorted_rows(growth.calendar_growth(ledger).drop("client_id"))
    assert len(months) == 24 and months[12] == ("2025-01", 15, 15, 50.0, 15)
    assert months[:4] == [
        ("2024-01", 10, None, None, 10),
        ("2024-02", 0, -10, None, 10),
        ("2024-03", 0, 0, None, 10),
        ("2024-04", 0, 0, None, 0),
    ]


def test_revenue_bridge_reconciles_consecutive_months(spark):
    january = [
        (client, total, "2024-01-31")
        for client, total in (("A", 1), ("B", 10), ("C", 100))
    ]
    february = [
        (client, total, "2024-02-01")
        for client, total in (("B", 30), ("C", 60), ("D", 1000))
    ]
    assert collect_sorted_rows(
        growth.build_revenue_bridge(billed(spark, *january, *february), QUARTER)
    ) == [
        ("2024-02", 111, 1000, -1, 20, -40, 1090),
        ("2024-03", 1090, 0, -1090, 0, 0, 0),
    ]


def test_restated_months_are_added_removed_or_changed(spark):
    closed = billed(
        spark, ("A", 1, "2024-01-05"), ("B", 2, "2024-01-05"), ("C", 3, "2024-01-05")
    )
    current = billed(
        spark, ("A", 1, "2024-02-05"), ("B", 5, "2024-01-05"), ("C", 3, "2024-01-09")
    )
    assert collect_sorted_rows(growth.find_restated_months(closed, current)) == [
        ("A", "2024-01", 1, None, -1, "removed"),
        ("A", "2024-02", None, 1, 1, "added"),
        ("B", "2024-01", 2, 5, 3, "changed"),
    ]


def test_revenue_cube_distinguishes_subtotals_from_null_values(spark):
    invoices_df = make_ledger(
        spark, ("A", 1, "2DAY"), ("A", 10, None), ("Z", 100, "2DAY")
    ).invoices
    gold_clients_df = client_records(spark, {"client_id": "A", "tier": "gold"})
    cube_df = breakdowns.build_revenue_cube(Ledger(invoices_df, gold_clients_df)).where(
        "level_no IN (3, 7)"
    )
    assert collect_sorted_rows(cube_df.drop("status", "shipment_type")) == [
        (3, "gold", 2, 1, 11),
        (3, None, 1, 1, 100),
        (7, None, 3, 2, 111),
    ]


def test_client_history_starts_new_period_only_on_value_change(spark):
    days = [f"2024-01-0{day}" for day in (1, 2, 3, 4, 4)]
    rows = zip("AAAAA", ("gold", None, "gold", "bronze", "silver"), days)
    history_df = clients.client_history(
        records(client_records, spark, "client_id tier received_at", *rows)
    )
    assert collect_sorted_rows(history_df.drop("client_id", "status")) == [
        (1, "gold", parse_utc_timestamp(days[0]), parse_utc_timestamp(days[3])),
        (2, "silver", parse_utc_timestamp(days[3]), None),
    ]


def test_conflicts_and_contributions_identify_surviving_record(spark):
    rows = zip("IIIII", (None, 1, 1, 2, 3), "abccd")
    records_df = records(invoice_records, spark, "invoice_id total source_file", *rows)
    assert collect_sorted_rows(audits.find_invoice_conflicts(records_df)) == [
        ("I", "total", 3, 1, "1.00", 3, "2.00")
    ]
    assert collect_sorted_rows(audits.source_contribution(records_df)) == [
        ("a", 1, 1, 0, 0, 0),
        ("b", 1, 0, 1, 0, 0),
        ("c", 2, 0, 0, 1, 1),
        ("d", 1, 0, 0, 0, 1),
    ]


def test_reconciliation_assigns_each_amount_to_exactly_one_bucket(spark):
    rows = [
        ("I", 1, "A", "2025-12-31"),
        ("I", 2),
        ("J", 4, "A", "2026-01-01"),
        ("K", 8, "N", "2024-01-01"),
        (None, 16, "A"),
        (None, 32),
    ]
    records_df = records(
        invoice_records, spark, "invoice_id total client_id start_date", *rows
    )
    buckets_df = audits.reconcile_revenue(records_df, make_ledger(spark).clients).drop(
        "n_records"
    )
    assert dict(collect_sorted_rows(buckets_df)) == {
        "reported": 1,
        "superseded": 2,
        "outside_window": 4,
        "no_named_client": 8,
        "undated": 16,
        "lost_without_id": 32,
    }


def test_postdated_invoice_is_not_counted_as_on_time(spark):
    arrival_times = (
        "2024-01-09",
        "2024-01-10",
        "2024-01-17T23:59:59",
        "2024-01-18",
        "2024-04-10",
    )
    rows = (
        (n, "2024-01-10", received_at) for n, received_at in enumerate(arrival_times)
    )
    lag_df = audits.compute_delivery_lag(
        records(invoice_records, spark, "invoice_id start_date received_at", *rows)
    )
    assert collect_sorted_rows(lag_df) == [("2024-01", 5, 1, 0.5, 0.75, 0.75, 91)]


def test_currency_exposure_counts_each_accepted_invoice_once(spark):
    rows = [
        ("INV-0000001", "C00001", "$9", "USD"),
        ("INV-0000001", "C00001", "1", " eur"),
        ("INV-0000001", "C00001", "10", "EUR"),
        ("INV-0000002", "rejected", "100", "EUR"),
        ("INV-0000003", "C00001", "1000", "USD"),
        ("INV-0000003", "C00001", "1000", "EUR"),
    ]
    export_rows = [
        (
            n,
            invoice,
            client,
            "Ann Lee",
            "2024-01-05",
            None,
            None,
            total,
            None,
            currency,
            None,
        )
        for n, (invoice, client, total, currency) in enumerate(rows)
    ]
    exposure_df = currency_exposure(
        table(spark, SCHEMAS["invoice_export"], export_rows)
    )
    assert collect_sorted_rows(exposure_df) == [("2024-01", "EUR", 1, 1)]


def test_scorecard_reports_data_loss_per_file(spark):
    lines = ["id,status", *["C00001,y"] * 9, "bad,y", "C00001,y,extra"]
    intake = scan_landing(
        make_landing(spark, {"clients_1.csv": lines, "clients_2.csv": []})
    )
    assert collect_sorted_rows(
        build_file_scorecard(intake, infer_layouts(intake)).drop("feed")
    ) == [
        ("clients_1.csv", "read", 9, 1, 1, "client_name, start_date, tier"),
        ("clients_2.csv", "unreadable", 0, 0, 0, None),
    ]
