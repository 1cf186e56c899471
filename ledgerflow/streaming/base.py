"""Base class for streaming jobs, providing checkpointing and exactly-once table commits."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.policy import DEFAULT_POLICY, Policy
from ledgerflow.session import unless_configured
from ledgerflow.sources.tables import SCHEMAS
from ledgerflow.storage.folders import Folder, escape_glob_path
from ledgerflow.storage.versioned import VersionedTable

FILES_PER_BATCH = 10_000

# Streaming state grows with the number of invoices, so keep it off the JVM heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class StreamJob(ABC):
    """A streaming job that reads files from `inbox` and stores its checkpoint and tables in `folder`.

    On restart, Spark replays the unfinished micro-batch with the same rows and batch ID. Jobs read
    the table versions preceding that ID and commit under it, and commits are idempotent. A restart
    therefore never loses or duplicates data, regardless of where the job was interrupted.
    `files_per_batch` only bounds the work redone after a restart; it does not affect results.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        files_per_batch: int = FILES_PER_BATCH,
        policy: Policy = DEFAULT_POLICY,
    ):
        self.spark = spark
        self.inbox = inbox
        self.folder = folder
        self.files_per_batch = files_per_batch
        self.policy = policy

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the stream whose micro-batches are passed to `apply`. Aggregations emit updated rows only."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def catch_up(self) -> None:
        """Start or resume the query, process all available data, and stop."""
        writer = self.source().writeStream.outputMode("update").foreachBatch(self.apply)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        # By default Spark lists a batch's files with one task per file, and does so again on resume.
        listing_conf = {
            _LISTING_PARALLELISM_KEY: str(self.spark.sparkContext.defaultParallelism)
        }
        with unless_configured(self.spark, _ROCKSDB_STATE_CONF | listing_conf):
            writer.trigger(availableNow=True).start().awaitTermination()

    def keep_up(self, poll_interval_seconds: float) -> None:
        """Poll for new data and process it until interrupted."""
        while True:
            self.catch_up()
            time.sleep(poll_interval_seconds)

    def watch(self, folder: str, file_format: str, schema: str) -> DataFrame:
        """Return a streaming DataFrame over the files arriving in `folder`, oldest file first."""
        Folder(self.spark, folder).create()
        # By default Spark skips files that are moved in with a modification time over a week old.
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch,
            maxFileAge="36500d",
            recursiveFileLookup=True,
        )
        return reader.load(escape_glob_path(folder), file_format, schema)

    def records(self, table_name: str) -> DataFrame:
        """Stream records from the Parquet files arriving in `<inbox>/<table_name>`."""
        return self.watch(f"{self.inbox}/{table_name}", "parquet", SCHEMAS[table_name])

    def table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        lookup_by: Sequence[str] = (),
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, keys, lookup_by
        )
