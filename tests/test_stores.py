from dataclasses import replace
from datetime import date
from decimal import Decimal
from operator import add

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count

from ledgerflow.jobs.monthly_model import MonthlyModel
from ledgerflow.jobs.upserts import ClientStore, InvoiceStore, prepare_client_export
from ledgerflow.jobs.withdrawals import RevocableInvoiceStore, diff_invoices
from ledgerflow.operators.joins import BROADCAST_SETTING, Lookup, join_on
from ledgerflow.schema import CLIENT_COLUMNS, MODEL_COLUMNS, ddl
from ledgerflow.storage.merged import MergedTable
from ledgerflow.storage.scratch import get_shared_folder, stage
from ledgerflow.storage.versioned import BUCKET_BYTES_KEY, VersionedTable
from tests.helpers import (
    client_records,
    invoice_records,
    get_query_plan,
    collect_sorted_rows,
    table,
)

KEY_VALUE_SCHEMA = "key string, value int"


def test_stage_writes_to_shared_folder(spark):
    assert (
        get_shared_folder(spark).removeprefix("file:")
        in stage(spark.range(3)).inputFiles()[0]
    )


def test_versions_upsert_by_key_before_and_after_compaction(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, f"{tmp_path}/table [1]", KEY_VALUE_SCHEMA, ["key"], combine_every=2
    )
    assert collect_sorted_rows(versioned_table.read()) == []
    batches = {
        0: [("a", 1), ("a", 2), (None, 1)],
        9: [("b", 1), (None, 2)],
        10: [],
        11: [("a", 4)],
    }
    for version, rows in [*batches.items(), (12, [("a", 3)]), (12, [("a", 99)])]:
        versioned_table.commit(version, table(spark, KEY_VALUE_SCHEMA, rows))

    assert {path.split("/")[-2] for path in versioned_table.read().inputFiles()} == {
        "11-2",
        "12",
    }
    assert collect_sorted_rows(versioned_table.read()) == [
        ("a", 3),
        ("b", 1),
        (None, 2),
    ]
    assert collect_sorted_rows(versioned_table.read(before=9)) == batches[0]
    lookup = Lookup.of(table(spark, "key string", [("a",), (None,)]), "key")
    assert collect_sorted_rows(versioned_table.read(only=lookup)) == [
        ("a", 3),
        (None, 2),
    ]
    with pytest.raises(ValueError, match="versions after 5"):
        versioned_table.commit(5, table(spark, KEY_VALUE_SCHEMA, []))
    with pytest.raises(ValueError, match="other input"):
        versioned_table.commit(12, table(spark, KEY_VALUE_SCHEMA, []), identity="new")


def test_small_lookup_prunes_buckets_and_skips_old_commits(spark, tmp_path, configure):
    configure({BUCKET_BYTES_KEY: "10000"})
    versioned_table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], combine_every=3
    )
    versioned_table.commit(
        0, spark.range(20_000).selectExpr("string(id) AS key", "int(id) AS value")
    )
    for version in range(1, 10):
        versioned_table.commit(
            version, table(spark, KEY_VALUE_SCHEMA, [("7", -version)])
        )

    # Corrupt unrelated bucket files and older commits to verify that the lookup skips them.
    bucket_files = list(tmp_path.glob("8-2/bucket=*/*.parquet"))
    unrelated_files = [
        file
        for file in bucket_files
        if not {"7", "12345"} & set(pq.read_table(file)["key"].to_pylist())
    ]
    assert len(bucket_files) >= 16 and len(unrelated_files) >= len(bucket_files) - 2
    for file in [
        *unrelated_files,
        *(tmp_path / f"commits/{commit_id}" for commit_id in range(9)),
    ]:
        file.write_text("spoiled by the test")
    lookup = Lookup.of(table(spark, "key string", [("7",), ("12345",)]), "key")
    assert collect_sorted_rows(replace(versioned_table).read(only=lookup)) == [
        ("12345", 12345),
        ("7", -9),
    ]


def test_large_version_is_written_once_and_lookup_prunes_row_groups(
    spark, tmp_path, configure
):
    configure({BUCKET_BYTES_KEY: "10000", "parquet.block.size": "20000"})
    versioned_table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    versioned_table.commit(
        0,
        spark.range(0, 20_000, 1, 1).selectExpr(
            "string(id) AS key", "int(id) AS value"
        ),
    )
    (file,) = tmp_path.rglob("*.parquet")

    # Corrupt the row groups that contain neither key's bucket.
    parquet_file = pq.ParquetFile(file)
    content = bytearray(file.read_bytes())
    target_buckets = set(
        pq.read_table(file, filters=[("key", "in", ["7", "12345"])])[
            "_bucket"
        ].to_pylist()
    )
    row_groups = range(parquet_file.num_row_groups)
    unrelated_groups = [
        n
        for n in row_groups
        if target_buckets.isdisjoint(
            parquet_file.read_row_group(n)["_bucket"].to_pylist()
        )
    ]
    assert len(unrelated_groups) > len(row_groups) / 2
    for group_index in unrelated_groups:
        offset = parquet_file.metadata.row_group(group_index).column(0).data_page_offset
        content[offset : offset + 64] = bytes(64)
    file.write_bytes(content)
    file.with_name(f".{file.name}.crc").unlink()
    lookup = Lookup.of(table(spark, "key string", [("7",), ("12345",)]), "key")
    assert collect_sorted_rows(versioned_table.read(only=lookup)) == [
        ("12345", 12345),
        ("7", 7),
    ]


def test_load_looks_up_only_previously_loaded_records(
    spark, tmp_path, configure, monkeypatch
):
    def spy_restrict(lookup, df):
        scanned_dirs.extend({path.split("/")[-2] for path in df.inputFiles()})
        return original_restrict(lookup, df)

    scanned_dirs = []
    original_restrict = Lookup.restrict
    monkeypatch.setattr(Lookup, "restrict", spy_restrict)
    configure({BUCKET_BYTES_KEY: "100"})
    store = RevocableInvoiceStore(spark, str(tmp_path))
    store.load(
        invoice_records(
            spark, {"record_id": 5, "total": 5, "tax": 5}, {"invoice_id": "I"}
        )
    )
    late_df = invoice_records(
        spark, {"record_id": 2, "total": 2, "source_file": "late"}
    )
    store.load(late_df)
    assert scanned_dirs == ["1"]
    assert collect_sorted_rows(store.read().select("invoice_id", "total", "tax")) == [
        ("I", None, None),
        (None, 2, 5),
    ]
    store.withdraw(late_df)
    assert collect_sorted_rows(store.read().select("invoice_id", "total", "tax")) == [
        ("I", None, None),
        (None, 5, 5),
    ]


def test_lookup_too_large_to_broadcast_prefilters_rows_before_shuffle(
    spark, configure, monkeypatch
):
    def spy_join_on(df, *args):
        join_input_counts.append(df.count())
        return join_on(df, *args)

    join_input_counts = []
    monkeypatch.setattr("ledgerflow.operators.joins.join_on", spy_join_on)
    configure({BROADCAST_SETTING: "10000"})
    source_df, keys_df = (
        spark.range(0, 50_000, step).selectExpr("string(nullif(id, 0)) AS key")
        for step in (1, 50)
    )
    lookup = Lookup.of(keys_df, "key")
    assert not lookup.fits_broadcast
    assert collect_sorted_rows(lookup.restrict(source_df)) == collect_sorted_rows(
        keys_df
    )
    assert 1_000 <= max(join_input_counts) < 2_000


def test_new_records_and_stored_rows_are_merged_in_one_shuffle(spark, tmp_path, capsys):
    merged_table = MergedTable(
        spark, str(tmp_path), "invoice_id", ["total"], extra_columns={"n": "bigint"}
    )
    count_agg = (count("record_id"), add)
    initial_df = invoice_records(
        spark, {"record_id": 5, "total": 5}, {"record_id": 6, "invoice_id": "Other"}
    )
    merged_table.table.commit(0, merged_table.merge(0, initial_df, n=count_agg))
    late_df = invoice_records(
        spark, {}, {"total": 1}, {"invoice_id": "New", "total": 2}
    )
    merged_df = merged_table.merge(1, late_df, n=count_agg)
    assert get_query_plan(merged_df, capsys).count("Exchange hashpartitioning") == 1
    assert collect_sorted_rows(
        merged_df.select("invoice_id", "total", "n", "before.n")
    ) == [
        ("New", 2, 1, None),
        (None, 1, 3, 1),
    ]


def test_interrupted_load_leaves_table_readable_and_can_be_retried(
    spark, tmp_path, stop_before_commit
):
    def collect_stored_rows():
        return collect_sorted_rows(
            store.read().drop("start_date", "subtotal", "tax", "shipment_type")
        )

    store = InvoiceStore(spark, f"{tmp_path}/invoices")
    store.apply(
        invoice_records(
            spark, {"record_id": 5, "invoice_id": "I", "client_id": "A", "total": 5}
        )
    )
    late_df = invoice_records(
        spark,
        {"record_id": 1, "invoice_id": "I", "total": 1},
        {"record_id": 9, "invoice_id": "I", "client_id": "B"},
    )
    with stop_before_commit("invoices"):
        store.apply(late_df)
    assert collect_stored_rows() == [("I", "A", 5, 1, 1)]
    for loads in ([late_df], [late_df], [late_df, late_df]):
        store.apply(*loads)
        assert collect_stored_rows() == [("I", "A", 1, 1, 2)]
    store.apply(invoice_records(spark, {"invoice_id": "New"}))
    assert collect_stored_rows() == [("I", "A", 1, 1, 2), ("New", None, None, 5, 5)]


def test_withdrawing_delivery_restores_superseded_values(
    spark, tmp_path, stop_before_commit
):
    rows = [
        ("bad", "I", 1),
        ("good", "I", 2),
        ("bad", "J", 3),
        ("good", None, 4),
        ("bad", None, 5),
    ]
    columns = ("source_file", "invoice_id", "total")
    records_df = invoice_records(spark, *(dict(zip(columns, row)) for row in rows))
    store = RevocableInvoiceStore(spark, str(tmp_path))
    store.load(records_df)
    before_df = store.read()
    bad_df = records_df.where("source_file = 'bad'")
    with stop_before_commit("invoices"):
        store.withdraw(bad_df)
    assert collect_sorted_rows(store.read()) == collect_sorted_rows(before_df)

    for operation in (store.withdraw, store.load, store.withdraw):
        operation(bad_df)
        assert collect_sorted_rows(store.read().select("invoice_id", "total")) == [
            ("I", 2),
            (None, 4),
        ]
    diff_df = diff_invoices(before_df, store.read()).select(
        "invoice_id", "total", "outcome"
    )
    assert collect_sorted_rows(diff_df) == [
        ("I", 2, "changed"),
        ("J", None, "removed"),
        (None, 4, "unchanged"),
    ]


def test_export_upsert_fills_nulls_once_and_preserves_existing_values(spark, tmp_path):
    store = ClientStore(spark, str(tmp_path))
    store.apply(
        client_records(spark, {"client_id": "C00001", "client_name": "Kept Name"})
    )
    rows = [
        (1, "C00001", "new name", "gold"),
        (2, "C00002", "bo ek", None),
        (3, "C00003", "?", "gold"),
    ]
    export_rows = [
        (row_id, client, name, None, None, tier) for row_id, client, name, tier in rows
    ]
    export_df = prepare_client_export(
        table(spark, f"row_id long, {ddl(*CLIENT_COLUMNS)}", export_rows)
    )
    for loads, outcomes in (
        ([export_df], ("filled", "inserted")),
        ([export_df, export_df], ("unchanged", "unchanged")),
    ):
        store.apply(*loads)
        assert collect_sorted_rows(store.read().drop("status", "start_date")) == [
            ("C00001", "Kept Name", "gold", outcomes[0]),
            ("C00002", "Bo Ek", None, outcomes[1]),
        ]


def test_refresh_writes_only_changed_partitions_and_drops_empty_ones(
    spark, tmp_path, stop_before_commit
):
    def make_model_df(*days):
        rows = [
            ("A", None, str(n), day, Decimal(1), None) for n, day in enumerate(days)
        ]
        return table(spark, ddl(*MODEL_COLUMNS), rows)

    def get_january_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("data/year_month=2024-01/*")
        }

    monthly_model = MonthlyModel(spark, str(tmp_path))
    before_df = make_model_df(date(2024, 1, 9), date(2024, 2, 9))
    after_df = make_model_df(date(2024, 1, 9), None)
    monthly_model.refresh(before_df)
    original_mtimes = get_january_mtimes()
    with stop_before_commit("reports"):
        monthly_model.refresh(after_df)
    assert collect_sorted_rows(
        monthly_model.read().drop("year_month")
    ) == collect_sorted_rows(before_df)

    for _ in range(2):
        # Simulate a refresh that was interrupted before clearing the February partition.
        before_df.where("invoice_id = '1'").write.parquet(
            f"{tmp_path}/data/year_month=2024-02", "overwrite"
        )
        assert collect_sorted_rows(monthly_model.refresh(after_df)) == [
            ("2024-01", 1, 1, 1, False),
            ("2024-02", 1, 0, 0, True),
            ("undated", 0, 1, 1, True),
        ]
    parquet_df = spark.read.parquet(f"{tmp_path}/data").select(
        "invoice_id", "year_month"
    )
    assert collect_sorted_rows(parquet_df) == [("0", "2024-01"), ("1", "undated")]
    assert original_mtimes and get_january_mtimes() == original_mtimes
