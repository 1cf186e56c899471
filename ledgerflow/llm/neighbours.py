"""Exact nearest neighbour search by inner product, using a block matrix join over int8 codes.

Each task holds one block of queries in memory and streams one stripe of candidates in tiles. The
product of a tile's int8 codes estimates every score, and the quantisation error norms bound the
error of each estimate. Only pairs whose upper bound reaches a query's current top-k threshold are
rescored in double precision and considered for its heap. The bound always holds, so pruning never
drops a true neighbour.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from ledgerflow.llm.arrays import find_run_offsets, to_matrix
from ledgerflow.session import get_shuffle_partitions
from ledgerflow.storage.scratch import stage

_TILE_QUERIES, _TILE_CANDIDATES = 256, 2048
_MIN_STRIPE_ROWS = 2 * _TILE_CANDIDATES
_RESCORE_BATCH_ELEMENTS = 1 << 20
# Allows for rounding error in the double precision arithmetic itself, relative to a vector's norm.
_ROUNDING_TOLERANCE = 1e-10
_CELL_KEY = ("block", "stripe", "width")


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, count: int, block_numbers: int = 1 << 22
) -> DataFrame:
    """Return the `count` nearest candidates per query as query_id, rank (1-based), vec_id and score.

    Both inputs must have `vec_id` and `embedding`; other columns are ignored. The score is the inner
    product of the original vectors, and ties go to the smaller id. Each query is compared with all
    candidates of the same dimension, except the one with the same id. Rows with a null id are
    dropped, as are vectors that are null, all zero or contain a null or non-finite value. Duplicate
    ids keep their lexicographically greatest vector. If either input is empty, so is the result.

    Each query block holds about `block_numbers` values. Candidates are shuffled once per block.
    """
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    n_elements = queries.agg(F.sum(col("width") + 8 * count)).collect()[0][0] or 1
    n_blocks = ceil(n_elements / block_numbers)
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    n_stripes = max(
        1, min(ceil(n_partitions / n_blocks), candidates.count() // _MIN_STRIPE_ROWS)
    )

    def assign_cells(
        df: DataFrame, hash_axis: tuple[str, int], replica_axis: tuple[str, int]
    ) -> DataFrame:
        df = df.withColumn(
            hash_axis[0], pmod(xxhash64("vec_id"), hash_axis[1]).cast("int")
        )
        return df.withColumn(
            replica_axis[0], explode(sequence(lit(0), lit(replica_axis[1] - 1)))
        )

    block_axis = ("block", n_blocks)
    stripe_axis = ("stripe", n_stripes)
    cells = assign_cells(queries, block_axis, stripe_axis).withColumn("side", lit(0))
    cells = cells.unionByName(
        assign_cells(candidates, stripe_axis, block_axis).withColumn("side", lit(1))
    )
    cells = cells.repartitionById(
        n_blocks * n_stripes, col("block") * n_stripes + col("stripe")
    )
    local_top_k = cells.sortWithinPartitions(*_CELL_KEY, "side").mapInArrow(
        partial(_search_cells, count), "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= count
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    df = df.where(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    )
    df = (
        df.groupBy(col("vec_id").cast("long"))
        .agg(F.max("embedding"))
        .toDF("vec_id", "embedding")
    )
    return stage(df.withColumn("width", size("embedding")))


class QuantisedVectors:
    """Vectors and their int8 codes. Each equals `scale * codes` plus an error of known norm."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.vectors = vectors.astype(np.float64)
        self.scales = np.abs(self.vectors).max(axis=1) / 127
        scaled = self.vectors / self.scales[:, None]
        self.codes = np.rint(scaled).astype(np.int8)
        self.norms = np.linalg.norm(scaled, axis=1) * self.scales
        self.errors = (
            np.linalg.norm(scaled - self.codes, axis=1) * self.scales
            + _ROUNDING_TOLERANCE * self.norms
        )

    def estimate(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated pairwise inner products and their error bounds."""
        # Float matmul is much faster than integer matmul, and exact while the sums fit the mantissa.
        exact_dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        products = self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T
        # With x = x' + e and y = y' + f: |x.y - x'.y'| <= |e||y| + (|x| + |e|)|f|.
        bound_factors = np.column_stack([self.errors, self.norms + self.errors])
        error_bounds = bound_factors @ np.stack([other.norms, other.errors])
        return products * self.scales[:, None] * other.scales, error_bounds


class _TopKSearch:
    """Track the top k neighbours of each query in a tile, using a min-heap of (score, -id)."""

    def __init__(self, queries: QuantisedVectors, count: int):
        self._queries, self._count = queries, count
        self._heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]

    def offer(self, candidates: QuantisedVectors) -> None:
        query_idx, candidate_idx = self._survivors(candidates)
        scores = np.empty(len(query_idx))
        batch_size = max(1, _RESCORE_BATCH_ELEMENTS // candidates.vectors.shape[1])
        for start in range(0, len(query_idx), batch_size):
            pairs = slice(start, start + batch_size)
            products = (
                self._queries.vectors[query_idx[pairs]]
                * candidates.vectors[candidate_idx[pairs]]
            )
            scores[pairs] = products.sum(axis=1)

        # Duplicate vectors all pass pruning together, so push only each query's top k from this tile.
        ids = candidates.ids[candidate_idx]
        ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        top_k = np.lexsort([ids, -scores, query_idx])[ranks < self._count]
        for row, score, vec_id in zip(
            query_idx[top_k].tolist(), scores[top_k].tolist(), ids[top_k].tolist()
        ):
            heap = self._heaps[row]
            (heapq.heappush if len(heap) < self._count else heapq.heappushpop)(
                heap, (score, -vec_id)
            )

    def _survivors(self, candidates: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        estimates, error_bounds = self._queries.estimate(candidates)
        is_not_self = self._queries.ids[:, None] != candidates.ids
        thresholds = np.array(
            [
                heap[0][0] if len(heap) == self._count else -np.inf
                for heap in self._heaps
            ]
        )
        if np.isinf(thresholds).any() and len(candidates.ids) > self._count:
            lower_bounds = np.where(is_not_self, estimates - error_bounds, -np.inf)
            thresholds = np.maximum(
                thresholds,
                np.partition(lower_bounds, -self._count, axis=1)[:, -self._count],
            )
        return np.nonzero(
            is_not_self & (estimates + error_bounds >= thresholds[:, None])
        )

    def result(self) -> pa.RecordBatch:
        entries = [entry for heap in self._heaps for entry in heap]
        return pa.record_batch(
            {
                "query_id": np.repeat(
                    self._queries.ids, [len(heap) for heap in self._heaps]
                ),
                "vec_id": pa.array(
                    [-negated_id for _, negated_id in entries], pa.int64()
                ),
                "score": pa.array([score for score, _ in entries], pa.float64()),
            }
        )


def _iter_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, bool, QuantisedVectors]]:
    """Split sorted batches into tiles, yielding (cell key, is_candidate, vectors) for each."""
    for batch in batches:
        *key_columns, side = (batch[name].to_numpy() for name in (*_CELL_KEY, "side"))
        run_offsets = find_run_offsets(*key_columns, side)
        for run_start, run_end in zip(run_offsets, run_offsets[1:]):
            key = tuple(column[run_start] for column in key_columns)
            tile_size = _TILE_CANDIDATES if side[run_start] else _TILE_QUERIES
            for start in range(run_start, run_end, tile_size):
                tile = batch[start : min(start + tile_size, run_end)]
                vectors = to_matrix(tile["embedding"], width=key[-1])
                yield key, side[run_start], QuantisedVectors(
                    tile["vec_id"].to_numpy(), vectors
                )


def _search_cells(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, tiles in groupby(_iter_tiles(batches), itemgetter(0)):
        searches: list[_TopKSearch] = []
        for _, is_candidate, vectors in tiles:
            if is_candidate:
                for search in searches:
                    search.offer(vectors)
            else:
                searches.append(_TopKSearch(vectors, count))
        yield from (search.result() for search in searches)
