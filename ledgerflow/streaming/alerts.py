"""Emit one alert per client, on the day its cumulative potential savings first exceed a threshold."""

from __future__ import annotations

from functools import cached_property
from itertools import count, takewhile

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, lit, struct, unix_date, when

from ledgerflow.functions.dates import to_utc_date
from ledgerflow.functions.money import to_wide_decimal
from ledgerflow.operators.frames import empty_table, union_all
from ledgerflow.operators.joins import Lookup
from ledgerflow.operators.merge import keep_first_row
from ledgerflow.storage.folders import Folder, escape_glob_path
from ledgerflow.storage.scratch import checkpoint_and_aggregate
from ledgerflow.storage.versioned import VersionedTable
from ledgerflow.streaming.base import StreamJob


class SavingsAlerts(StreamJob):
    """Accumulates potential savings from each invoice's earliest complete record, by UTC receipt date.

    Records in the pending files may be out of order. Micro-batches therefore only stage records,
    and days are settled (applied to client balances) once all pending files have been processed.

    The threshold is checked at the end of each day, since a credit note later that day still counts.
    The latest day stays open until a later one arrives or `close_day` is called. A late record for
    an already settled day is still counted, on top of the settled balance.
    """

    @cached_property
    def _invoices(self) -> VersionedTable:
        """All invoices seen so far, for deduplication. Open invoices are rewritten until settled."""
        schema = (
            "invoice_id string, client_id string, received_at timestamp, record_id bigint, "
            f"savings {self._money}, is_settled boolean"
        )
        return self.table("invoices", schema, lookup_by=["invoice_id"])

    @cached_property
    def _balances(self) -> VersionedTable:
        schema = f"client_id string, savings {self._money}, n_invoices bigint, is_alerted boolean"
        return self.table("balances", schema, ["client_id"])

    @cached_property
    def _alerts(self) -> VersionedTable:
        schema = f"client_id string, alert_date date, savings {self._money}, n_invoices bigint"
        return self.table("alerts", schema)

    @property
    def _money(self) -> str:
        return f"decimal(38,{self.policy.rerouted.scale})"

    def source(self) -> DataFrame:
        records = self.records("invoice_records").dropna(
            subset=["invoice_id", "client_id", "total"]
        )
        pricing = self.policy.rerouted
        savings = to_wide_decimal(col("total") - pricing.price(), pricing.scale).alias(
            "savings"
        )
        return records.select(
            "invoice_id", "client_id", "received_at", "record_id", savings
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        _get_earliest_records(batch_df).write.parquet(
            f"{self.folder}/arrivals/{batch_id}", mode="overwrite"
        )

    def catch_up(self) -> None:
        super().catch_up()
        latest_version = self._invoices.latest()
        if self._alerts.latest() != latest_version:
            self._settle(latest_version)
        # Each run commits as version 2 * its last batch ID, reserving the next odd version for `close_day`.
        staging = Folder(self.spark, f"{self.folder}/arrivals")
        candidate_ids = count(0 if latest_version is None else latest_version // 2 + 1)
        pending_ids = list(
            takewhile(lambda batch_id: staging.exists(str(batch_id)), candidate_ids)
        )
        if pending_ids:
            records = self.spark.read.parquet(
                *(escape_glob_path(f"{staging.location}/{n}") for n in pending_ids)
            )
            self._advance(records, 2 * pending_ids[-1], closing=False)

    def close_day(self) -> None:
        """Process pending files and settle the open day. Call once no more records will arrive for it."""
        self.catch_up()
        latest_version = self._invoices.latest()
        if latest_version is not None and latest_version % 2 == 0:
            empty_df = empty_table(self.spark, self._invoices.schema).drop("is_settled")
            self._advance(empty_df, latest_version + 1, closing=True)

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _advance(self, records: DataFrame, version: int, closing: bool) -> None:
        previous_version = self._invoices.latest(before=version)
        if previous_version is not None:
            open_invoices = self._invoices.changes(previous_version).where(
                ~col("is_settled")
            )
            records = open_invoices.drop("is_settled").unionByName(records)

        latest_day = unix_date(to_utc_date(F.max("received_at")))
        earliest_records, open_day = checkpoint_and_aggregate(
            _get_earliest_records(records), latest_day
        )
        if previous_version is not None:
            invoice_ids = Lookup.of_stored(
                earliest_records.select("invoice_id"), "invoice_id"
            )
            settled_invoices = self._invoices.read(
                before=version, only=invoice_ids
            ).where("is_settled")
            earliest_records = earliest_records.join(
                settled_invoices, "invoice_id", "anti"
            )
        is_settled = lit(closing) | (unix_date(to_utc_date("received_at")) < open_day)
        self._invoices.commit(
            version, earliest_records.withColumn("is_settled", is_settled)
        )
        self._settle(version)

    def _settle(self, version: int) -> None:
        """Add the invoices settled in `version` to client balances by day, and commit any new alerts."""
        daily_totals = (
            self._invoices.changes(version)
            .where("is_settled")
            .groupBy("client_id", to_utc_date("received_at").alias("alert_date"))
            .agg(F.sum("savings").alias("savings"), F.count("*").alias("n_invoices"))
        )
        # An opening balance has a null date, so it sorts before the client's daily rows.
        client_ids = Lookup.of(daily_totals.select("client_id").distinct(), "client_id")
        opening_balances = self._balances.read(before=version, only=client_ids)
        cumulative_window = Window.partitionBy("client_id").orderBy("alert_date")
        daily_totals = union_all([opening_balances, daily_totals]).withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("savings", "n_invoices")
            }
        )
        closing_balance = struct("alert_date", "savings", "n_invoices")
        client_summary = daily_totals.groupBy("client_id").agg(
            F.max(closing_balance).alias("last"),
            F.min(
                when(col("savings") > self.policy.amount_limit, closing_balance)
            ).alias("first_over"),
            bool_or(col("is_alerted").eqNullSafe(True)).alias("was_alerted"),
        )
        balances = client_summary.select(
            "client_id",
            "last.savings",
            "last.n_invoices",
            (col("was_alerted") | isnotnull("first_over")).alias("is_alerted"),
            when(~col("was_alerted"), col("first_over")).alias("alert"),
        )
        alerts = self._balances.commit(version, balances).where(isnotnull("alert"))
        self._alerts.commit(version, alerts.select("client_id", "alert.*"))


def _get_earliest_records(records: DataFrame) -> DataFrame:
    return keep_first_row(records, "invoice_id", struct("received_at", "record_id"))
