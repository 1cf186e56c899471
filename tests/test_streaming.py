"""Check that streaming jobs handle late records and recover from mid-batch failures."""

from datetime import date

import pytest

from ledgerflow.cli import main
from ledgerflow.storage.versioned import BUCKET_BYTES_KEY
from ledgerflow.streaming.alerts import SavingsAlerts
from ledgerflow.streaming.landing import LandingInvoices
from ledgerflow.streaming.model import BillingModel
from ledgerflow.streaming.records import BillingSpells, DistinctRecords, FeedHealth
from ledgerflow.streaming.revenue import MonthlyRevenue
from tests.helpers import client_records, invoice_records, collect_sorted_rows


def make_job(job_cls, spark, tmp_path, **options):
    return job_cls(spark, f"{tmp_path}/inbox", f"{tmp_path}/job", **options)


def append_invoice_records(job, *records):
    df = invoice_records(job.spark, *records).coalesce(1)
    df.write.parquet(f"{job.inbox}/invoice_records", mode="append")


def append_client_record(job, **record):
    client_records(job.spark, record).write.parquet(
        f"{job.inbox}/client_records", mode="append"
    )


def stop_and_resume(job, failure_context):
    with failure_context:
        job.catch_up()
    type(job)(job.spark, job.inbox, job.folder).catch_up()


def test_drops_duplicates_and_keeps_corrections(spark, tmp_path, stop_before_commit):
    job = make_job(DistinctRecords, spark, tmp_path)
    append_invoice_records(job, {"invoice_id": "I"}, {"invoice_id": "I"})
    job.catch_up()
    append_invoice_records(
        job,
        {"invoice_id": "I", "received_at": "2030-01-01"},
        {"invoice_id": "I", "total": 2},
    )
    stop_and_resume(job, stop_before_commit("records"))
    assert collect_sorted_rows(job.result().select("invoice_id", "total")) == [
        ("I", 2),
        ("I", None),
    ]


def test_late_record_is_counted_in_all_seven_sliding_windows(
    spark, tmp_path, stop_before_commit
):
    job = make_job(FeedHealth, spark, tmp_path, files_per_batch=1)
    append_invoice_records(
        job, {"received_at": "2024-03-07T23:59:59"}, {"received_at": "2025-01-01"}
    )
    append_invoice_records(
        job, {"received_at": "2024-03-08", "start_date": "2024-02-06"}
    )
    stop_and_resume(job, stop_before_commit("windows"))
    windows = collect_sorted_rows(
        job.result().select("window_start", "n_records", "n_late")
    )
    assert len(windows) == 15
    assert windows[:2] == [(date(2024, 3, 1), 1, 0), (date(2024, 3, 2), 2, 1)]
    assert windows[7] == (date(2024, 3, 8), 1, 1)


def test_late_invoice_merges_two_sessions(spark, tmp_path, stop_before_commit):
    job = make_job(BillingSpells, spark, tmp_path)
    append_invoice_records(
        job,
        *(
            {"client_id": "A", "start_date": day}
            for day in ("2024-01-01", "2024-03-01")
        ),
    )
    job.catch_up()
    assert job.result().count() == 2
    append_invoice_records(
        job,
        *(
            {"client_id": "A", "start_date": day}
            for day in ("2024-01-31", "2024-03-01")
        ),
    )
    stop_and_resume(job, stop_before_commit("spells"))
    assert collect_sorted_rows(job.result()) == [
        ("A", date(2024, 1, 1), date(2024, 3, 1), 3)
    ]


def test_correction_moves_invoice_to_another_month(spark, tmp_path, stop_before_commit):
    job = make_job(MonthlyRevenue, spark, tmp_path)
    append_invoice_records(
        job,
        {"record_id": 5, "invoice_id": "I", "start_date": "2024-01-31", "total": 100},
    )
    job.catch_up()
    assert collect_sorted_rows(job.result()) == [("2024-01", None, 1, 100, 100)]
    append_invoice_records(
        job,
        {
            "record_id": 1,
            "invoice_id": "I",
            "start_date": "2024-02-01",
            "shipment_type": "2DAY",
        },
    )
    stop_and_resume(job, stop_before_commit("summary"))
    assert collect_sorted_rows(job.result()) == [("2024-02", "2DAY", 1, 100, 50)]


def test_late_client_records_backfill_and_update_client_name(
    spark, tmp_path, stop_before_commit
):
    def collect_client_names():
        return collect_sorted_rows(job.result().select("client_name", "waited"))

    job = make_job(BillingModel, spark, tmp_path)
    append_invoice_records(
        job, {"invoice_id": "I", "client_id": "A", "received_at": "2024-02-01"}
    )
    job.catch_up()
    assert collect_client_names() == [(None, None)]
    append_client_record(
        job, record_id=5, client_id="A", client_name="Old", received_at="2025-01-01"
    )
    stop_and_resume(job, stop_before_commit("model"))
    assert collect_client_names() == [("Old", True)]
    append_client_record(
        job, record_id=1, client_id="A", client_name="New", received_at="2024-02-01"
    )
    job.catch_up()
    assert collect_client_names() == [("New", False)]


def test_alert_is_emitted_exactly_once_after_day_closes(
    spark, tmp_path, stop_before_commit, configure
):
    def make_charge(invoice_id, client_id, total, day_and_time, **overrides):
        record = {
            "invoice_id": invoice_id,
            "client_id": client_id,
            "total": total,
            "shipment_type": "2DAY",
        }
        return {**record, "received_at": f"2024-01-{day_and_time}", **overrides}

    job = make_job(SavingsAlerts, spark, tmp_path)
    append_invoice_records(
        job,
        make_charge("1", "A", 2_000_000, "01T09:00"),
        make_charge("2", "B", 2, "01T09:00", record_id=9),
    )
    job.catch_up()
    assert collect_sorted_rows(job.result()) == []

    append_invoice_records(
        job, make_charge("2", "B", 1_000_002, "01T09:00", record_id=3)
    )
    append_invoice_records(job, make_charge("3", "A", -1_000_000, "01T23:00"))
    job.catch_up()
    with stop_before_commit("alerts"):
        job.close_day()

    append_invoice_records(
        job,
        make_charge("1", "A", 9_000_000, "02"),
        make_charge("4", "A", 2, "03"),
        make_charge("5", "B", 2, "03"),
    )
    configure({"spark.sql.session.timeZone": "UTC"})
    main(["close-day", job.inbox, job.folder])
    assert collect_sorted_rows(job.result()) == [
        ("A", date(2024, 1, 3), 500_001, 3),
        ("B", date(2024, 1, 1), 500_001, 1),
    ]


def test_late_file_that_sorts_first_overrides_stored_values(
    spark, tmp_path, stop_before_commit
):
    job = make_job(LandingInvoices, spark, tmp_path)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "invoices_b [2].csv").write_text("no,total,tax\nINV-0000001,2,1\n")
    (inbox / "invoices_empty.csv").touch()
    job.catch_up()
    (inbox / "invoices_a 10:30.csv").write_text("total,ref\n7,INV-0000001\n")
    (inbox / "_invoices_c.csv").write_text("ref\nINV-0000001\n")
    stop_and_resume(job, stop_before_commit("invoices"))
    assert collect_sorted_rows(
        job.result().select("invoice_id", "total", "tax", "n_files")
    ) == [("INV-0000001", 7, 1, 3)]
    reports_df = spark.read.csv(f"{job.folder}/intake/*", header=True)
    assert collect_sorted_rows(reports_df.select("file_path", "reason").dropna()) == [
        ("invoices_empty.csv", "empty")
    ]


def test_invoice_table_is_independent_of_batch_size(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for suffix, amounts in (("b", "2,2"), ("a", "1,")):
        (tmp_path / f"inbox/invoices_{suffix}.csv").write_text(
            f"invoice_id,total,tax\nI,{amounts}\n"
        )
    for batch_size in (1, 10_000):
        job = LandingInvoices(
            spark,
            f"{tmp_path}/inbox",
            f"{tmp_path}/{batch_size}",
            files_per_batch=batch_size,
        )
        job.catch_up()
        assert collect_sorted_rows(job.result().select("total", "tax", "n_files")) == [
            (1, 2, 2)
        ]


def test_small_files_do_not_create_one_task_per_file(spark, tmp_path):
    class LandingInvoicesSpy(LandingInvoices):
        def apply(self, batch, batch_id):
            self.group = str(spark.streams.active[0].runId)
            super().apply(batch, batch_id)

    (tmp_path / "inbox").mkdir()
    for file_index in range(200):
        (tmp_path / f"inbox/invoices_{file_index:03}.csv").write_text(
            f"invoice_id,total\nI,{file_index}\n"
        )
    job = make_job(LandingInvoicesSpy, spark, tmp_path)
    job.catch_up()
    tracker = spark.sparkContext.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job.group))
    stages = [
        tracker.getStageInfo(stage_id)
        for info in job_infos
        for stage_id in info.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= 20
    assert collect_sorted_rows(job.result().select("total", "n_files")) == [(0, 200)]


def write_out_of_order_files(job):
    """Write three invoice files, with the latest records in the oldest file."""

    def make_record(record_id, invoice_id, total, day):
        base_fields = {
            "client_id": "A",
            "shipment_type": "2DAY",
            "start_date": f"2024-{day:02}-01",
        }
        record_fields = {
            "record_id": record_id,
            "invoice_id": invoice_id,
            "total": total,
            "received_at": f"2024-06-0{day}",
        }
        return record_fields | base_fields

    append_invoice_records(
        job, make_record(1, "I", 9_000_000, 5), make_record(2, "J", 2, 3)
    )
    append_invoice_records(
        job, make_record(3, "K", 400_002, 2), make_record(4, "J", 2, 3)
    )
    append_invoice_records(job, make_record(5, "I", 600_000, 1))


@pytest.mark.parametrize("files_per_batch", [1, 2, 10_000])
def test_alerts_are_independent_of_batch_size(spark, tmp_path, files_per_batch):
    job = make_job(SavingsAlerts, spark, tmp_path, files_per_batch=files_per_batch)
    write_out_of_order_files(job)
    job.catch_up()
    assert collect_sorted_rows(job.result()) == [("A", date(2024, 6, 2), 500_001, 2)]


@pytest.mark.parametrize(
    "kind", [DistinctRecords, FeedHealth, BillingSpells, MonthlyRevenue, BillingModel]
)
def test_results_are_independent_of_batch_and_bucket_size(
    spark, tmp_path, configure, kind
):
    single_batch_job = make_job(kind, spark, tmp_path)
    write_out_of_order_files(single_batch_job)
    append_client_record(
        single_batch_job, client_id="A", client_name="Late", received_at="2024-06-03"
    )
    single_batch_job.catch_up()
    configure({BUCKET_BYTES_KEY: "2000"})
    multi_batch_job = kind(
        spark, single_batch_job.inbox, f"{tmp_path}/cut", files_per_batch=1
    )
    multi_batch_job.catch_up()
    assert (
        collect_sorted_rows(multi_batch_job.result())
        == collect_sorted_rows(single_batch_job.result())
        != []
    )
