"""Evaluate each model on held-out data and check that this data does not leak into training."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from ledgerflow import Ledger, Period
from ledgerflow.ingest.intake import scan_landing
from ledgerflow.ingest.rules import plain_shape
from ledgerflow.learning.churn import predict_churn_risk
from ledgerflow.learning.column_roles import learn_column_roles
from ledgerflow.learning.forecast import forecast_revenue
from ledgerflow.learning.segments import segment_clients
from ledgerflow.learning.shipment_types import predict_shipment_types
from ledgerflow.policy import month_start
from ledgerflow.queries.inputs import read_ledger
from ledgerflow.queries.models import TEST_QUARTER
from ledgerflow.sources.landing import read_archive
from ledgerflow.sources.tables import SCHEMAS, read_table
from ledgerflow.storage.scratch import checkpoint
from tests.helpers import (
    client_records,
    invoice_records,
    make_landing,
    collect_sorted_rows,
    table,
)

HISTORY_PERIOD = Period(date(2024, 1, 1), TEST_QUARTER - timedelta(days=1))


@pytest.fixture(scope="module")
def ledger(spark, data_root):
    ledger = read_ledger(spark, f"{data_root}/sf0.01")
    return Ledger(checkpoint(ledger.invoices), checkpoint(ledger.clients))


@pytest.fixture(scope="module")
def past_only(ledger):
    return Ledger(
        ledger.invoices.where(col("start_date") < TEST_QUARTER), ledger.clients
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Build a synthetic ledger of clients billed 100 a month, some of whom churn before the test quarter."""
    end_offsets = {f"steady {n}": 3 for n in range(30)} | {
        f"left {n} months early": -n for n in range(1, 15)
    }
    end_offsets |= {"no totals": 3, None: 3}
    invoices = [
        {
            "invoice_id": (client, month_offset),
            "client_id": client,
            "start_date": month_start(TEST_QUARTER, month_offset).isoformat(),
            "total": None if client == "no totals" else 100,
        }
        for client, end_offset in end_offsets.items()
        for month_offset in range(-27, end_offset)
    ]
    clients = (
        {"client_id": client, "client_name": "Some Name"} for client in end_offsets
    )
    undated_invoice = {"client_id": "left 1 months early", "total": 5}
    return Ledger.from_records(
        invoice_records(spark, *invoices, undated_invoice),
        client_records(spark, *clients),
    )


def test_segments_have_low_variance_and_assign_clients_to_nearest_centroid(ledger):
    scored = segment_clients(ledger.invoices)
    rows = np.array([row[1:] for row in scored.rows.collect()])
    features = rows[:, :4]
    segments = rows[:, 4].astype(int)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(features)), segments]
    assert (assigned_distances <= distances.min(axis=1) + 0.001).all()
    unexplained_variance_ratio = (assigned_distances**2).sum() / (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    assert scored.metrics["unexplained_share"] == pytest.approx(
        unexplained_variance_ratio, rel=0.01
    )
    assert unexplained_variance_ratio < 0.2


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    shipment_types = {"A": "GROUND", "B": "GROUND", "C": "2DAY", "D": "COURIER"}
    invoices = invoice_records(
        spark,
        *[{"client_id": c, "shipment_type": t} for c, t in shipment_types.items()] * 10,
    )
    segments = {
        row.client_id: row.segment for row in segment_clients(invoices).rows.collect()
    }
    assert segments.keys() == set("ABC")
    assert segments["A"] == segments["B"] != segments["C"]


def test_shipment_type_predictions_are_accurate_without_label_leakage(ledger):
    scored = predict_shipment_types(ledger.invoices, TEST_QUARTER)
    is_correct = [
        label == predicted for _, label, predicted in scored.rows.collect() if label
    ]
    assert scored.metrics["accuracy"] == pytest.approx(np.mean(is_correct))
    assert np.mean(is_correct) > 0.75

    train_labels = when(col("start_date") < TEST_QUARTER, col("shipment_type"))
    train_only_scored = predict_shipment_types(
        ledger.invoices.withColumn("shipment_type", train_labels), TEST_QUARTER
    )
    assert collect_sorted_rows(
        train_only_scored.rows.drop("known_type")
    ) == collect_sorted_rows(scored.rows.drop("known_type"))


def test_shipment_type_prediction_uses_amount_and_falls_back_to_client_history(spark):
    def make_invoice(invoice_id, client_id, total, shipment_type=None):
        columns = {
            "client_id": client_id,
            "total": total,
            "shipment_type": shipment_type,
        }
        return {"invoice_id": invoice_id, "start_date": "2024-01-01", **columns}

    labeled = [make_invoice(f"a{n}", "A", 10 + n, "2DAY") for n in range(9)]
    labeled += [make_invoice(f"b{n}", "B", 9000 + 500 * n, "FREIGHT") for n in range(9)]
    unlabeled = [
        make_invoice("1", "A", None),
        make_invoice("2", "B", 0, "freight"),
        make_invoice("3", None, -9000),
    ]
    predictions = predict_shipment_types(
        invoice_records(spark, *labeled, *unlabeled), TEST_QUARTER
    ).rows
    assert collect_sorted_rows(predictions) == [
        ("1", None, "2DAY"),
        ("2", None, "FREIGHT"),
        ("3", None, "FREIGHT"),
    ]


def test_shipment_type_is_predicted_without_training_data(spark):
    scored = predict_shipment_types(invoice_records(spark, {"total": 0}), TEST_QUARTER)
    assert collect_sorted_rows(scored.rows) == [(None, None, "GROUND")]
    assert scored.metrics == {"accuracy": None}


def test_forecast_is_stable_for_active_clients_and_zero_for_churned_clients(planted):
    forecasts = {
        row.client_id: row.forecast
        for row in forecast_revenue(planted, HISTORY_PERIOD).rows.collect()
    }
    assert forecasts["steady 0"] == pytest.approx(100, rel=0.3)
    assert forecasts["left 6 months early"] == forecasts["no totals"] == 0


def test_inactive_clients_have_higher_churn_risk_than_active_clients(planted):
    scored = predict_churn_risk(planted, TEST_QUARTER)
    churned = {row.client_id for row in scored.rows.collect() if row.churned}
    assert churned == {f"left {n} months early" for n in range(1, 6)}
    assert scored.metrics == {"area_under_roc": 1}


def test_forecast_beats_last_month_baseline_without_data_leakage(ledger, past_only):
    scored = forecast_revenue(ledger, HISTORY_PERIOD)
    rows = collect_sorted_rows(scored.rows)
    absolute_error = sum(abs(float(actual) - forecast) for *_, actual, forecast in rows)
    assert scored.metrics["absolute_error"] == pytest.approx(absolute_error)
    assert absolute_error < 0.95 * scored.metrics["last_month_error"]

    ledger_rows = ledger.model().dropna(subset=["client_name", "start_date"]).collect()
    clients = {
        row.client_id
        for row in ledger_rows
        if HISTORY_PERIOD.first <= row.start_date <= HISTORY_PERIOD.last
    }
    actual_revenue = {
        (client, f"2025-{month}"): 0 for client in clients for month in (10, 11, 12)
    }
    for row in ledger_rows:
        if (key := (row.client_id, f"{row.start_date:%Y-%m}")) in actual_revenue:
            actual_revenue[key] += row.total or 0
    assert {row[:2]: row[2] for row in rows} == actual_revenue

    train_only_rows = collect_sorted_rows(
        forecast_revenue(past_only, HISTORY_PERIOD).rows
    )
    assert [row[3] for row in train_only_rows] == pytest.approx(
        [row[3] for row in rows]
    )


def test_churn_risk_ranks_churned_clients_higher_without_data_leakage(
    ledger, past_only
):
    scored = predict_churn_risk(ledger, TEST_QUARTER)
    rows = collect_sorted_rows(scored.rows)
    churned = np.array([row[1] for row in rows])
    risk = np.array([row[2] for row in rows])
    auc = (np.sign(risk[churned][:, None] - risk[~churned]).mean() + 1) / 2
    assert scored.metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert auc > 0.8

    ledger_rows = ledger.model().dropna(subset=["client_name", "start_date"]).collect()
    recent_clients = {
        row.client_id
        for row in ledger_rows
        if date(2025, 4, 1) <= row.start_date < TEST_QUARTER
    }
    retained_clients = {
        row.client_id
        for row in ledger_rows
        if TEST_QUARTER <= row.start_date < date(2026, 1, 1)
    }
    assert {row[0]: row[1] for row in rows} == {
        client: client not in retained_clients for client in recent_clients
    }

    train_only_rows = collect_sorted_rows(
        predict_churn_risk(past_only, TEST_QUARTER).rows
    )
    assert [row[2] for row in train_only_rows] == pytest.approx(risk.tolist(), abs=1e-4)


def test_amount_and_tier_columns_are_classified_in_any_order(spark):
    templates = {
        "total": "{n}080.50",
        "subtotal": "{n}000.25",
        "tax": "8{n}.25",
        "tier": "gold",
        "other": "NA",
    }
    files, expected = {}, []
    for file_no in range(8):
        column_order = (list(templates) * 3)[file_no : file_no + len(templates)]
        lines = [
            ",".join(templates[role].format(n=n) for role in column_order)
            for n in range(1, 10)
        ]
        files[f"invoices_{file_no}.csv"] = ["a,b,c,d,e", *lines, "", "1,2,3,4,5,6"]
        expected += [
            (f"invoices_{file_no}.csv", column_no, role)
            for column_no, role in enumerate(column_order, 1)
        ]
    edge_case_labels = [
        ("invoices_0.csv", 1, None),
        ("invoices_0.csv", 9, "unheard of"),
        expected[0],
    ]
    labels = table(spark, SCHEMAS["column_labels"], expected + edge_case_labels)
    scored = learn_column_roles(
        scan_landing(make_landing(spark, files), plain_shape), labels
    )
    assert collect_sorted_rows(scored.rows.drop("held_out")) == expected


def test_column_role_predictions_are_accurate_without_label_leakage(spark, data_root):
    folder = f"{data_root}/sf0.01"
    intake = scan_landing(read_archive(spark, folder), plain_shape)
    labels = read_table(spark, folder, "column_labels")
    scored = learn_column_roles(intake, labels)
    rows = collect_sorted_rows(scored.rows)
    held_out_files = sorted({row[0] for row in rows})[3::4]
    assert {row[0] for row in rows if row[2]} == set(held_out_files)

    predictions = {row[:2]: row[3] for row in rows if row[2]}
    is_correct = [
        predictions[row[:2]] == row.label
        for row in labels.dropna().collect()
        if row[:2] in predictions
    ]
    assert scored.metrics["held_out_accuracy"] == pytest.approx(np.mean(is_correct))
    assert np.mean(is_correct) > 0.85

    train_only_scored = learn_column_roles(
        intake, labels.where(~col("file_path").isin(held_out_files))
    )
    assert collect_sorted_rows(train_only_scored.rows) == rows
