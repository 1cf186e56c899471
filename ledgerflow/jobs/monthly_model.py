"""The model table, partitioned by invoice month so that a refresh overwrites only changed partitions.

    <path>/data/year_month=<month>/    a standard partitioned Parquet table, usable by any reader
    <path>/reports/                    the change report of each refresh

Partitions are replaced one at a time, so an interrupted refresh can leave a mix of old and new
partitions. The next refresh compares the model with the stored data and completes the update.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, equal_null, lit

from ledgerflow.functions.dates import year_month
from ledgerflow.functions.money import coalesce_zero, to_wide_decimal
from ledgerflow.operators.frames import empty_table, fingerprint
from ledgerflow.schema import MODEL_COLUMNS, ddl
from ledgerflow.storage.folders import Folder, escape_glob_path
from ledgerflow.storage.scratch import checkpoint, stage
from ledgerflow.storage.versioned import VersionedTable

_REPORT_SCHEMA = (
    "year_month string, n_before bigint, n_after bigint, total decimal(38,2), rewritten boolean, "
    "fingerprint string"
)


class MonthlyModel:
    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._data = spark, f"{path}/data"
        self._reports = VersionedTable(
            spark, f"{path}/reports", _REPORT_SCHEMA, ["year_month"]
        )
        Folder(spark, self._data).create()

    def is_new(self) -> bool:
        return self._reports.latest() is None

    def refresh(self, model: DataFrame) -> DataFrame:
        """Sync the table with `model` and return each month's row counts before and after.

        Idempotent: rerunning with the same model gives the same table and report, whether or not
        the previous run completed.
        """
        month = coalesce(year_month("start_date"), lit("undated"))
        df = stage(model.select(*MODEL_COLUMNS, month.alias("year_month")))
        monthly_stats = checkpoint(_aggregate_by_month(df))
        incoming = _collect_fingerprints(monthly_stats)
        stored = _collect_fingerprints(_aggregate_by_month(self.read()))

        idempotency_key = sha256(repr(sorted(incoming.items())).encode()).hexdigest()
        version = self._reports.first_version_for(idempotency_key)
        report = self._reports.commit(
            version, self._compare(monthly_stats, version), idempotency_key
        )

        if changed := [
            partition
            for partition in incoming
            if incoming[partition] != stored.get(partition)
        ]:
            # Rebalance to split large partitions across tasks and write small ones as a single file.
            df = df.where(col("year_month").isin(changed)).hint(
                "rebalance", "year_month"
            )
            writer = df.write.partitionBy("year_month").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self._data, mode="overwrite")
        empty_df = empty_table(self._spark, ddl(*MODEL_COLUMNS))
        for partition in stored.keys() - incoming.keys():
            empty_df.write.parquet(
                f"{self._data}/year_month={partition}", mode="overwrite"
            )
        return report.drop("fingerprint")

    def read(self) -> DataFrame:
        """Read the current table. Filtering on `year_month` enables partition pruning."""
        schema = f"{ddl(*MODEL_COLUMNS)}, year_month string"
        return self._spark.read.schema(schema).parquet(escape_glob_path(self._data))

    def _compare(self, monthly_stats: DataFrame, version: int) -> DataFrame:
        previous = self._reports.read(before=version).where(col("n_after") > 0)
        previous = previous.selectExpr(
            "year_month", "n_after AS n_before", "fingerprint AS earlier"
        )
        monthly_stats = previous.join(monthly_stats, "year_month", "full").fillna(
            0, ["n_before", "n_after"]
        )
        return monthly_stats.select(
            "year_month",
            "n_before",
            "n_after",
            to_wide_decimal(coalesce_zero("total")).alias("total"),
            (~equal_null("fingerprint", "earlier")).alias("rewritten"),
            "fingerprint",
        )


def _aggregate_by_month(df: DataFrame) -> DataFrame:
    return df.groupBy("year_month").agg(
        count("*").alias("n_after"),
        F.sum("total").alias("total"),
        fingerprint(*MODEL_COLUMNS).alias("fingerprint"),
    )


def _collect_fingerprints(monthly_stats: DataFrame) -> dict[str, str]:
    return dict(monthly_stats.select("year_month", "fingerprint").collect())
