"""Sum counts by key over a whole corpus, shuffling compressed blocks instead of one row per key.

A corpus has about as many distinct n-grams as words. As Spark rows they would be several times the
size of the text; pre-aggregated within each task, sorted and compressed, they are smaller than it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerflow.llm.arrays import hash_rows, downcast_unsigned, find_run_offsets
from ledgerflow.llm.hash_arrays import HashArrays

# Each row holds either a block of keys and counts or a few metrics reported by a shard.
BLOCK_SCHEMA = (
    "shard int, planes array<array<binary>>, topic int, figures array<bigint>"
)
_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "planes": pa.list_(pa.list_(pa.binary())),
        "topic": pa.int32(),
        "figures": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class CountTable:
    """A table of unsigned integers, made up of grouping key columns and count columns to sum."""

    keys: list[np.ndarray]
    counts: list[np.ndarray]

    def summed(self) -> tuple[np.ndarray, CountTable]:
        """Sum counts by key and return the sorted key hashes with the aggregated table in the same order."""
        hashes = hash_rows(self.keys)
        return self._summed_along(np.argsort(hashes), hashes)

    def blocks(self, target: HashArrays) -> pa.RecordBatch:
        """Sum counts by key and return one compressed block per shard of `target` that receives rows."""
        hashes = hash_rows(self.keys)
        hash_bits = 64 - max(1, int(self.keys[0].max(initial=0)).bit_length())
        sort_key = self.keys[0].astype(np.uint64) << np.uint64(hash_bits)
        sort_key |= hashes & np.uint64((1 << hash_bits) - 1)
        hashes, table = self._summed_along(np.argsort(sort_key), hashes)

        shards = target.shard_of(hashes)
        order = np.argsort(shards, kind="stable")
        offsets = find_run_offsets(shards[order])
        columns = [column[order] for column in table.keys + table.counts]
        compressor = zstandard.ZstdCompressor(level=1)
        rows = [
            {
                "shard": shards[order[start]],
                "planes": _compress_columns(
                    [c[start:end] for c in columns], compressor
                ),
            }
            for start, end in zip(offsets, offsets[1:])
        ]
        return pa.RecordBatch.from_pylist(rows, _BLOCK_ARROW_SCHEMA)

    def _summed_along(
        self, order: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, CountTable]:
        starts = find_run_offsets(hashes[order])[:-1]
        first_indices = order[starts]
        sums = [
            downcast_unsigned(_segment_sums(column[order], starts))
            for column in self.counts
        ]
        return hashes[first_indices], CountTable(
            [column[first_indices] for column in self.keys], sums
        )


def report(shard: int, topic: int, metrics: Iterable[int]) -> pa.RecordBatch:
    """Build a metrics row for `collect_topic_totals`. Later `aggregate_shards` calls pass it through."""
    row = {
        "shard": shard,
        "topic": topic,
        "figures": [int(metric) for metric in metrics],
    }
    return pa.RecordBatch.from_pylist([row], _BLOCK_ARROW_SCHEMA)


def aggregate_shards(
    blocks: DataFrame,
    target: HashArrays,
    column_counts: tuple[int, int],
    finalize: Callable[[int, np.ndarray, CountTable], Iterable[pa.RecordBatch]],
) -> DataFrame:
    """Sum counts by key and call `finalize(shard, hashes, table)` in one task per shard of `target`.

    Empty shards are included. `column_counts` gives the number of key and count columns. The result
    contains the batches that `finalize` yields.
    """
    n_keys, n_counts = column_counts

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        chunks = [[np.empty(0, np.uint8)] * (n_keys + n_counts)]
        for batch in batches:
            yield batch.filter(batch["topic"].is_valid())
            chunks += [
                _decompress_columns(planes, decompressor)
                for planes in batch["planes"].drop_null().to_pylist()
            ]
        columns = [np.concatenate(column) for column in zip(*chunks)]
        chunks.clear()
        hashes, table = CountTable(columns[:n_keys], columns[n_keys:]).summed()
        columns.clear()
        yield from finalize(TaskContext.get().partitionId(), hashes, table)

    return blocks.repartitionById(target.shards, "shard").mapInArrow(
        merge_blocks, BLOCK_SCHEMA
    )


def collect_topic_totals(blocks: DataFrame) -> dict[int, list[int]]:
    """Execute the plan and sum each topic's metrics across shards."""
    metrics = blocks.selectExpr("topic", "posexplode(figures) AS (place, figure)")
    totals: dict[int, list[int]] = {}
    for topic, _, total in sorted(
        metrics.groupBy("topic", "place").sum("figure").collect()
    ):
        totals.setdefault(topic, []).append(total)
    return totals


def _segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, dtype=np.uint64, out=prefix_sums[1:])
    return np.diff(prefix_sums[starts], append=prefix_sums[-1:])


def _compress_columns(
    columns: list[np.ndarray], compressor: zstandard.ZstdCompressor
) -> list[list[bytes]]:
    """Delta-encode the sorted first column, then compress each byte plane of each column separately."""
    deltas = np.diff(columns[0], prepend=columns[0].dtype.type(0))
    matrices = (
        downcast_unsigned(column)[:, None].view(np.uint8)
        for column in [deltas, *columns[1:]]
    )
    return [
        [compressor.compress(plane.tobytes()) for plane in matrix.T]
        for matrix in matrices
    ]


def _decompress_columns(
    compressed: list[list[bytes]], decompressor: zstandard.ZstdDecompressor
) -> list[np.ndarray]:
    columns = []
    for planes in compressed:
        matrix = np.column_stack(
            [np.frombuffer(decompressor.decompress(p), np.uint8) for p in planes]
        )
        columns.append(matrix.view(f"u{len(planes)}").ravel())
    return [downcast_unsigned(np.cumsum(columns[0], dtype=np.uint64)), *columns[1:]]
