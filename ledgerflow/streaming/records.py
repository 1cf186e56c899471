"""Stateful streaming jobs over unmerged invoice records, backed by Spark's state store.

None uses a watermark, because late records must always be counted. All are aggregations, so
partial aggregation before the shuffle prevents skew from hot keys.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    datediff,
    explode,
    isnull,
    lag,
    lit,
)

from ledgerflow.functions.billing import CLIENT_ID_PATTERN, INVOICE_ID_PATTERN
from ledgerflow.functions.dates import to_utc_date
from ledgerflow.functions.text import matches
from ledgerflow.schema import INVOICE_COLUMNS, ddl
from ledgerflow.storage.versioned import VersionedTable
from ledgerflow.streaming.base import StreamJob


class DistinctRecords(StreamJob):
    """Deduplicates invoice records, dropping redeliveries and keeping corrections.

    `dropDuplicates` would shuffle every copy of a record to one task, which an aggregation avoids.
    A record is new if and only if the first and last batches containing it are the same.
    """

    @cached_property
    def _output(self) -> VersionedTable:
        return self.table("records", ddl(*INVOICE_COLUMNS))

    def source(self) -> DataFrame:
        # In a streaming query this is the batch timestamp, which stays the same when a batch is replayed.
        records = self.records("invoice_records").withColumn(
            "batch", current_timestamp()
        )
        is_new = F.min("batch") == F.max("batch")
        return records.groupBy(*INVOICE_COLUMNS).agg(is_new.alias("is_new"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._output.commit(batch_id, batch_df.where("is_new").drop("is_new"))

    def result(self) -> DataFrame:
        return self._output.read()


class FeedHealth(StreamJob):
    """Counts invalid IDs, missing totals and late records over sliding windows of UTC days."""

    window_days = 7
    late_after_days = 30

    @cached_property
    def _output(self) -> VersionedTable:
        counts_ddl = ", ".join(f"{name} bigint" for name in self._tests())
        return self.table(
            "windows", f"window_start date, {counts_ddl}", ["window_start"]
        )

    def source(self) -> DataFrame:
        checks = self._tests()
        records = self.records("invoice_records").withColumns(checks)
        window = F.window("received_at", f"{self.window_days} days", "1 day")
        counts = records.groupBy(window).agg(
            *(count_if(name).alias(name) for name in checks)
        )
        return counts.select(to_utc_date("window.start").alias("window_start"), *checks)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._output.commit(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._output.read()

    def _tests(self) -> dict[str, Column]:
        return {
            "n_records": lit(True),
            "n_bad_invoice_id": ~matches("invoice_id", INVOICE_ID_PATTERN),
            "n_bad_client_id": ~matches("client_id", CLIENT_ID_PATTERN),
            "n_no_total": isnull("total"),
            "n_late": datediff(to_utc_date("received_at"), "start_date")
            > self.late_after_days,
        }


class BillingSpells(StreamJob):
    """Sessionizes each client's billing days, starting a new session after a gap over `max_gap_days`.

    Per-client state is a set of billing days, bounded by the number of calendar days. New records
    replace all of a client's sessions, so a late invoice can extend a session or merge two.
    """

    max_gap_days = 30

    @cached_property
    def _output(self) -> VersionedTable:
        schema = "client_id string, first_date date, last_date date, n_days bigint"
        return self.table("spells", schema, ["client_id"])

    def source(self) -> DataFrame:
        billing_dates = (
            self.records("invoice_records").select("client_id", "start_date").dropna()
        )
        return billing_dates.groupBy("client_id").agg(
            collect_set("start_date").alias("days")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        client_window = Window.partitionBy("client_id").orderBy("day")
        gap = datediff("day", lag("day").over(client_window))
        days = batch_df.select("client_id", explode("days").alias("day")).withColumn(
            "gap", gap
        )
        session_id = count_if(col("gap") > self.max_gap_days).over(client_window)
        sessions = (
            days.withColumn("spell_no", session_id)
            .groupBy("client_id", "spell_no")
            .agg(
                F.min("day").alias("first_date"),
                F.max("day").alias("last_date"),
                count("*").alias("n_days"),
            )
        )
        self._output.commit(batch_id, sessions.drop("spell_no"))

    def result(self) -> DataFrame:
        return self._output.read()
