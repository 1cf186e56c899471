"""Backfill a streaming job by replaying historical data in its original arrival order.

The history is split into batches of equal duration. After each batch is written, the job resumes
from its checkpoint, processes the available data and stops, just as a scheduled job would.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from ledgerflow.operators.frames import union_all
from ledgerflow.sources.landing import Landing
from ledgerflow.sources.restore import restore_folder
from ledgerflow.streaming.base import StreamJob

DEFAULT_NUM_BATCHES = 3


def replay_records(
    job: StreamJob,
    tables: Mapping[str, DataFrame],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay record tables, keyed by table name, into the job's inbox."""
    for batch_filter in _build_batch_filters(
        tables.values(), "received_at", num_batches
    ):
        for name, records in tables.items():
            records.where(batch_filter).write.parquet(
                f"{job.inbox}/{name}", mode="append"
            )
        job.catch_up()


def replay_landing(
    job: StreamJob, archive: Landing, num_batches: int = DEFAULT_NUM_BATCHES
) -> None:
    """Replay archived landing files into the job's inbox."""
    for batch_filter in _build_batch_filters(
        [archive.files], "arrived_at", num_batches
    ):
        restore_folder(archive.where(batch_filter), job.inbox)
        job.catch_up()


def _build_batch_filters(
    tables: Iterable[DataFrame], time_col: str, num_batches: int
) -> list[Column]:
    timestamps = union_all(
        df.select(unix_micros(time_col).alias("micros")) for df in tables
    )
    min_ts, max_ts = timestamps.agg(F.min("micros"), F.max("micros")).fillna(0).first()
    bounds = (
        min_ts + (max_ts + 1 - min_ts) * i // num_batches
        for i in range(num_batches + 1)
    )
    bound_cols = (timestamp_micros(lit(bound)) for bound in bounds)
    return [
        (col(time_col) >= start) & (col(time_col) < end)
        for start, end in pairwise(bound_cols)
    ]
