"""Incrementally update the invoice table as CSV files with varying schemas land in a folder."""

from __future__ import annotations

from functools import cached_property
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, lit, substr

from ledgerflow.ingest.loading import LoadedFeeds
from ledgerflow.ingest.standardize import source_order
from ledgerflow.schema import INVOICE_COLUMNS, INVOICE_FIELDS, INVOICES
from ledgerflow.sources.files import LISTING_SCHEMA, list_files
from ledgerflow.sources.landing import infer_feed, read_files
from ledgerflow.storage.folders import Folder, escape_glob_path
from ledgerflow.storage.merged import MergedTable
from ledgerflow.storage.scratch import checkpoint, create_scratch_folder, stage
from ledgerflow.streaming.base import StreamJob


class LandingInvoices(StreamJob):
    """Cleans each new invoice file the same way as the billing run and merges it into a stored table.

    The stream carries only file metadata, since inferring a file's columns requires the whole
    file. Files must arrive atomically. Input skipped by each batch is reported in
    `<folder>/intake/<batch_id>`.

    Spark's file source ignores zero-byte and hidden files. Each `catch_up` call first lists these
    files itself and feeds their metadata to the stream through `<folder>/overlooked`.
    """

    @cached_property
    def _invoices(self) -> MergedTable:
        return MergedTable(
            self.spark,
            f"{self.folder}/invoices",
            "invoice_id",
            INVOICE_FIELDS,
            order_type="struct<file_path: string, line_no: bigint>",
            extra_columns={"n_files": "bigint"},
        )

    @property
    def _overlooked(self) -> str:
        return f"{self.folder}/overlooked"

    def source(self) -> DataFrame:
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        rel_path = substr("path", lit(len(Folder(self.spark, self.inbox).location) + 2))
        files = self.watch(self.inbox, "binaryFile", schema).select(
            rel_path, "length", "modificationTime"
        )
        ignored = self.watch(self._overlooked, "parquet", LISTING_SCHEMA)
        return (
            files.toDF(*ignored.columns)
            .where(_is_invoice_file() & ~_is_ignored_by_spark())
            .union(ignored)
        )

    def catch_up(self) -> None:
        for folder in (self.inbox, self._overlooked):
            Folder(self.spark, folder).create()
        known_files = self.spark.read.schema(LISTING_SCHEMA).parquet(
            escape_glob_path(self._overlooked)
        )
        ignored = list_files(self.spark, self.inbox).where(
            _is_invoice_file() & _is_ignored_by_spark()
        )
        new_files = checkpoint(ignored.join(known_files, "file_path", "anti"))
        if not new_files.isEmpty():
            new_files.write.parquet(self._overlooked, mode="append")
        super().catch_up()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark partitions the batch as if file contents were read, leaving only a few paths per task.
        batch_df = batch_df.coalesce(self.spark.sparkContext.defaultParallelism)
        if batch_df.isEmpty():
            return
        # Each file belongs to exactly one batch, so distinct file counts can be summed across batches.
        n_files = (count_distinct("file_path"), add)
        with create_scratch_folder(self.spark, "batch") as scratch:
            landing = read_files(batch_df, self.inbox, scratch)
            records = LoadedFeeds.load(
                landing, f"{self.folder}/intake/{batch_id}", self.policy
            ).rows(INVOICES)
            merged = self._invoices.merge(
                batch_id, stage(records, scratch), source_order(), n_files=n_files
            )
            self._invoices.table.commit(batch_id, merged.drop("before"))

    def result(self) -> DataFrame:
        return self._invoices.table.read().select(*INVOICE_COLUMNS, "n_files")


def _is_invoice_file() -> Column:
    return infer_feed(col("file_path")) == INVOICES


def _is_ignored_by_spark() -> Column:
    return (col("n_bytes") == 0) | col("file_path").rlike(r"\A[._]|\._COPYING_\z")
