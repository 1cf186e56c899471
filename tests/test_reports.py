"""Check report results against hand-calculated values and verify their query plans."""

from datetime import date
from decimal import Decimal

import pytest

from ledgerflow import Ledger, Period, Pricing
from ledgerflow.plans import growth, pricing, rankings
from ledgerflow.policy import DISCOUNTED, REROUTED
from ledgerflow.queries.catalog import QUERIES
from ledgerflow.queries.inputs import read_ledger
from tests.helpers import make_ledger, get_query_plan, collect_sorted_rows


def test_invoices_without_named_client_are_in_model_but_excluded_from_reports(spark):
    ledger = make_ledger(spark, ("A", None), ("N", 5), ("Z", 6), (" A", 7), (None, 8))
    assert ledger.model().count() == 5
    assert collect_sorted_rows(rankings.compute_client_totals(ledger)) == [
        ("A", "Same Name", 0)
    ]
    assert collect_sorted_rows(
        rankings.compute_client_totals(Ledger.from_model(ledger.model()))
    ) == [("A", "Same Name", 0)]


def test_client_column_is_suffixed_on_name_collision(spark):
    (row,) = (
        make_ledger(spark, ("A", 1, None, "2024-05-06"))
        .enriched("start_date")
        .collect()
    )
    assert (row.start_date, row.start_date_client) == (
        date(2024, 5, 6),
        date(2020, 1, 1),
    )


def test_top_clients_breaks_ties_by_lowest_client_id(spark):
    top_clients_df = rankings.get_top_clients(
        make_ledger(spark, *((client_id, 10) for client_id in "FEDCBA"), ("F", 1))
    )
    assert [row.client_id for row in top_clients_df.collect()] == list("FABCD")


def test_growth_compares_with_previous_invoiced_month(spark):
    totals_by_date = {
        "2023-12-31": 9,
        "2024-01-01": 100,
        "2024-03-15": 150,
        "2025-12-31": -75,
        "2026-01-01": 9,
    }
    invoices = [("A", total, None, day) for day, total in totals_by_date.items()]
    ledger = make_ledger(
        spark, *invoices, ("B", 0, None, "2024-01-05"), ("B", 10, None, "2024-02-05")
    )
    assert collect_sorted_rows(
        growth.compute_monthly_growth(ledger).drop("client_name")
    ) == [
        ("A", "2024-01", 100, 0, 0.0),
        ("A", "2024-03", 150, 50, 50.0),
        ("A", "2025-12", -75, -225, -150.0),
        ("B", "2024-01", 0, None, None),
        ("B", "2024-02", 10, 10, None),
    ]
    zeroed_df = growth.compute_monthly_growth(ledger, zero_every_first_month=True).drop(
        "client_name"
    )
    assert ("B", "2024-01", 0, 0, 0.0) in collect_sorted_rows(zeroed_df)


def test_discounts_and_rerouting(spark):
    shipment_types = ("GROUND", "FREIGHT", "2DAY", "EXPRESS")
    ledger = make_ledger(
        spark, *(("A", 100, name) for name in shipment_types), ("B", 100, " GROUND ")
    )

    def collect_metrics(report_df):
        return collect_sorted_rows(report_df.drop("client_name"))

    assert collect_metrics(rankings.compute_client_totals(ledger, DISCOUNTED)) == [
        ("A", 300),
        ("B", 100),
    ]
    assert collect_metrics(pricing.savings(ledger)) == [
        ("A", 400, 280, 120, 30.0),
        ("B", 100, 100, 0, 0.0),
    ]
    assert collect_metrics(pricing.savings(ledger, REROUTED, baseline=DISCOUNTED))[0][
        :4
    ] == ("A", 300, 280, 20)


def test_high_precision_rates_are_not_rounded(spark):
    precise_pricing = Pricing({"GROUND": Decimal("0.3333")})
    (row,) = rankings.compute_client_totals(
        make_ledger(spark, ("A", "0.01", "GROUND")), precise_pricing
    ).collect()
    assert row.total == Decimal("0.003333")


def test_savings_thresholds_are_exclusive(spark):
    ledger = make_ledger(
        spark,
        ("A", 1_000_000, "2DAY"),
        ("B", "1000000.01", "2DAY"),
        *[("C", 100, "2DAY"), ("C", -50, "GROUND")],
        *[("D", -100, "2DAY"), ("D", 50, "GROUND")],
        *[("E", 100, "2DAY"), ("E", -100, "GROUND")],
    )
    savings_df = pricing.savings(ledger)
    assert collect_sorted_rows(pricing.over_amount(savings_df).select("client_id")) == [
        ("B",)
    ]
    over_percent_df = pricing.over_percent(savings_df).select(
        "client_id", "percent_savings"
    )
    assert collect_sorted_rows(over_percent_df) == [("C", 80), ("D", 80)]


def test_monthly_sums_respect_period_starting_mid_month(spark):
    period = Period(date(2024, 1, 15), date(2024, 2, 10))
    days = ("2024-01-14", "2024-01-15", "2024-01-31", "2024-02-10", "2024-02-11", None)
    ledger = make_ledger(spark, *(("A", 1, "GROUND", day) for day in days))
    aggregated_ledger = Ledger(ledger.monthly_sums(period), ledger.clients)
    assert [
        row[-1]
        for row in collect_sorted_rows(
            growth.compute_monthly_totals(aggregated_ledger, period)
        )
    ] == [2, 1]
    assert collect_sorted_rows(
        pricing.savings(aggregated_ledger)
    ) == collect_sorted_rows(pricing.savings(ledger))


def test_top_clients_prunes_columns_and_avoids_global_sort(spark, data_root, capsys):
    plan = get_query_plan(
        rankings.get_top_clients(read_ledger(spark, f"{data_root}/sf0.001")),
        capsys,
        "formatted",
    )
    assert (
        "struct<record_id:bigint,invoice_id:string,client_id:string,total:decimal(18,2)>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "standardize_invoices",
        "revenue_ranking",
        "revenue_concentration",
        "calendar_growth",
        "revenue_by_tier_as_of",
        "price_scenarios",
        "client_statements",
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, data_root, capsys, name
):
    plan = get_query_plan(QUERIES[name](spark, f"{data_root}/sf0.001"), capsys)
    for node in (
        "Python",
        "InPandas",
        "InArrow",
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
    ):
        assert node not in plan
