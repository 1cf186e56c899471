"""A stored invoice table that supports rolling back faulty deliveries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, struct, when

from ledgerflow.operators.frames import fingerprint_tables, union_all
from ledgerflow.operators.joins import Lookup, join_on
from ledgerflow.operators.merge import merge_records
from ledgerflow.schema import INVOICE_COLUMNS, INVOICE_FIELDS, ddl
from ledgerflow.sources.tables import SCHEMAS
from ledgerflow.storage.versioned import VersionedTable


class RevocableInvoiceStore:
    """An invoice table equivalent to a full merge of all loaded records that have not been withdrawn.

    Superseded values must be restorable, so the source records are also stored, bucketed by invoice,
    with an index from each delivery to its invoices. A load or withdrawal re-merges only the affected
    invoices. Both are idempotent, and an interrupted operation must be retried before any other runs.
    """

    def __init__(self, spark: SparkSession, path: str):
        open_table = partial(VersionedTable, spark)
        self._records = open_table(
            f"{path}/records", SCHEMAS["invoice_records"], lookup_by=["invoice_id"]
        )
        index_schema = "source_file string, invoice_id string"
        invoice_schema = f"{ddl(*INVOICE_COLUMNS)}, n_records bigint"
        self._index = open_table(
            f"{path}/index", index_schema, lookup_by=["source_file"]
        )
        self._withdrawn = open_table(f"{path}/withdrawn", "source_file string")
        self._invoices = open_table(f"{path}/invoices", invoice_schema, ["invoice_id"])

    def load(self, records: DataFrame) -> None:
        """Add invoice records. Records from withdrawn deliveries are excluded from the merge."""
        idempotency_key = fingerprint_tables(records)
        version = self._invoices.first_version_for(idempotency_key)
        self._withdrawn.commit(
            version, records.select("source_file").limit(0), idempotency_key
        )
        self._records.commit(version, records)
        records = self._records.changes(version)
        affected = self._index.commit(
            version, records.select("source_file", "invoice_id").distinct()
        )
        # All records in this batch are already included, so only earlier ones need to be looked up.
        if self._records.latest(before=version) is not None:
            records = records.unionByName(
                self._records.read(
                    before=version, only=_build_invoice_id_lookup(affected)
                )
            )
        self._merge_again(records, version, idempotency_key)

    def withdraw(self, deliveries: DataFrame) -> None:
        """Retract all records from each `source_file`. Unknown or already withdrawn files are a no-op."""
        deliveries = deliveries.select("source_file").distinct()
        idempotency_key = fingerprint_tables(deliveries)
        version = self._invoices.first_version_for(idempotency_key)
        deliveries = Lookup.of_stored(
            self._withdrawn.commit(version, deliveries, idempotency_key), "source_file"
        )
        invoice_ids = _build_invoice_id_lookup(self._index.read(only=deliveries))
        # Add id-only rows so that invoices with no remaining records are written as tombstones.
        self._merge_again(
            union_all([self._records.read(only=invoice_ids), invoice_ids.rows]),
            version,
            idempotency_key,
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the current invoices, unaffected by later changes."""
        return (
            self._invoices.read().where(col("n_records") > 0).select(*INVOICE_COLUMNS)
        )

    def _merge_again(
        self, records: DataFrame, version: int, idempotency_key: str
    ) -> None:
        active_records = Lookup.of_stored(self._withdrawn.read(), "source_file").join(
            records, "anti"
        )
        n_records = count("record_id").alias("n_records")
        merged = merge_records(
            active_records, "invoice_id", INVOICE_FIELDS, "record_id", n_records
        )
        self._invoices.commit(version, merged, idempotency_key)


def diff_invoices(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each invoice in `before` with its values in `after`, marked removed, changed or unchanged."""
    old, new = (
        df.select("invoice_id", struct(*INVOICE_FIELDS).alias(name))
        for df, name in ((before, "old"), (after, "new"))
    )
    outcome = when(isnull("new"), "removed").when(col("old") != col("new"), "changed")
    joined = join_on(old, new, ["invoice_id"], "left", null_safe=True)
    return joined.select(
        "invoice_id", "new.*", outcome.otherwise("unchanged").alias("outcome")
    )


def _build_invoice_id_lookup(df: DataFrame) -> Lookup:
    return Lookup.of(df.select("invoice_id").distinct(), "invoice_id")
