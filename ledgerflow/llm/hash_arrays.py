"""Read-only maps from 64-bit hashes to rows of counts, stored as sorted, memory-mapped arrays.

A map is partitioned into shards, each written to one file by one task. A shard stores the top 48
bits of its hashes in sorted order: a bucket index for the first 16 and fingerprints for the next 32.
Count rows have low cardinality, so they are dictionary-encoded. Each entry takes about six bytes,
and the false positive rate is below one in a hundred million lookups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from ledgerflow.llm.arrays import (
    representative_indices,
    hash_rows,
    mix64,
    downcast_unsigned,
    find_run_offsets,
    to_lists,
)
from ledgerflow.sources.files import resolve_filesystem

_BUCKET_BITS = 16
# Operating systems limit memory mappings per process; shards beyond this limit are mapped on demand.
_MAX_OPEN_SHARDS = 8192


@dataclass(frozen=True)
class HashArrays:
    """A sharded map stored in a dedicated `folder`, which must have a URI scheme and a unique name.

    Workers memory-map the files in place if `is_mounted` is true, and use a local copy otherwise.
    """

    folder: str
    shards: int
    is_mounted: bool

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return downcast_unsigned(
            ((mix64(hashes) >> np.uint64(32)) * np.uint64(self.shards)) >> np.uint64(32)
        )

    def write(
        self, shard: int, hashes: np.ndarray, columns: Sequence[np.ndarray]
    ) -> None:
        """Write a shard's sorted hashes. A task retry atomically replaces the file with identical bytes."""
        buckets, fingerprints = _split_hashes(hashes)
        codes, _ = pd.factorize(hash_rows(columns))
        unique_idx = representative_indices(codes)
        offsets = np.searchsorted(buckets, np.arange((1 << _BUCKET_BITS) + 1)).astype(
            np.int32
        )
        arrays = [
            offsets,
            fingerprints,
            downcast_unsigned(codes),
            *(downcast_unsigned(column[unique_idx]) for column in columns),
        ]
        batch = pa.record_batch(
            {str(i): to_lists(array[None]) for i, array in enumerate(arrays)}
        )

        fs, folder = resolve_filesystem(self.folder)
        temp_path = f"{folder}/.{uuid4().hex}"
        with fs.open_output_stream(temp_path) as out, pa.ipc.new_file(
            out, batch.schema
        ) as writer:
            writer.write_batch(batch)
        fs.move(temp_path, f"{folder}/{shard}.arrow")

    def share_with_workers(self, spark: SparkSession) -> None:
        """Distribute the shards to executors unless the folder is mounted. Call after all are written."""
        if not self.is_mounted:
            spark.sparkContext.addFile(self.folder, recursive=True)

    def local_path(self, shard: int) -> str:
        if self.is_mounted:
            return f"{self.folder.removeprefix('file:')}/{shard}.arrow"
        return SparkFiles.get(f"{self.folder.rpartition('/')[2]}/{shard}.arrow")


class MappedArrays:
    """A worker's memory-mapped view of `HashArrays`. Workers on the same host share its pages.

    `convert` transforms a shard's count columns into the columns returned by `find`. Its input
    includes a sentinel row of zeros that represents missing hashes.
    """

    def __init__(
        self, arrays: HashArrays, convert: Callable[..., Sequence[np.ndarray]]
    ):
        self._arrays, self._convert = arrays, convert
        self._open: dict[int, tuple] = {}

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up `hashes`, returning a matrix with one row per converted column and one column per hash."""
        shards = self._arrays.shard_of(hashes)
        order = np.argsort(shards, kind="stable")
        shards, hashes = shards[order], hashes[order]
        runs = find_run_offsets(shards)
        results = [
            self._find_in(int(shards[start]), hashes[start:end])
            for start, end in zip(runs, runs[1:])
        ]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return np.hstack(results).take(inverse_order, axis=1)

    def _find_in(self, shard: int, hashes: np.ndarray) -> np.ndarray:
        offsets, fingerprints, codes, values = self._shard(shard)
        if len(fingerprints) == 0:
            return values.repeat(len(hashes), axis=1)
        buckets, targets = _split_hashes(hashes)
        pos = offsets[buckets].astype(np.int64)
        end = offsets[buckets + 1].astype(np.int64)
        # Vectorized binary search for the last fingerprint <= the target in each bucket.
        last = end - 1
        for power in reversed(range(int((end - pos).max()).bit_length())):
            probe = np.minimum(pos + (1 << power), last)
            pos += (probe - pos) * ((fingerprints[probe] <= targets) & (probe > pos))
        clamped_pos = np.minimum(pos, last)
        present = (pos < end) & (fingerprints[clamped_pos] == targets)
        return values.take(
            np.where(present, codes[clamped_pos].astype(np.int64), -1), axis=1
        )

    def _shard(self, shard: int) -> tuple:
        if shard not in self._open:
            if len(self._open) == _MAX_OPEN_SHARDS:
                self._open.popitem()
            with pa.memory_map(self._arrays.local_path(shard)) as file:
                batch = pa.ipc.open_file(file).get_batch(0)
            offsets, fingerprints, codes, *counts = (
                column.values.to_numpy() for column in batch.columns
            )
            values = self._convert(
                *(np.append(column.astype(np.int64), 0) for column in counts)
            )
            self._open[shard] = offsets, fingerprints, codes, np.stack(values)
        return self._open[shard]


def _split_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    high_bits = hashes >> np.uint64(32 - _BUCKET_BITS)
    return (high_bits >> np.uint64(32)).view(np.int64), high_bits.astype(np.uint32)
