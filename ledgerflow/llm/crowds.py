"""Exact similarity search within MinHash buckets that are too large to enumerate all pairs.

A `crowd` groups all nodes that shared an oversized bucket with one connected component of hubs.
Once each member has been compared with its hub, a group of true duplicates is a single component
and needs no more work. In a group that only shares boilerplate, nearly every member has too many
unique shingles to reach the similarity threshold, so a single shingle count prunes it. The remaining
candidates are compared in bounded-size tiles, which emit component merges instead of matching pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ledgerflow.llm.arrays import find_sorted
from ledgerflow.llm.shingles import MinHashConfig
from ledgerflow.operators.frames import empty_table
from ledgerflow.operators.joins import Lookup
from ledgerflow.storage.scratch import checkpoint

_LINKS = "root bigint, other_root bigint"
# Fixed overhead added to each member's shingle count, so the number of members per tile is also bounded.
_MEMBER_WEIGHT = 512
_COLUMNS_PER_PRODUCT = 2048


def find_large_bucket_links(
    members_df: DataFrame,
    shingles_df: DataFrame,
    config: MinHashConfig,
    tile_shingles: int,
) -> DataFrame:
    """Return root pairs that connect all components with a near-duplicate link in any `crowd` group.

    `members_df` has the columns `crowd`, `node` and `root`; `root` equals `crowd` for nodes in the
    hub component. `shingles_df` holds each node's shingles.
    """
    members_df = checkpoint(_filter_multi_component_buckets(members_df))
    if members_df.isEmpty():
        return empty_table(members_df.sparkSession, _LINKS)
    members_df = checkpoint(_filter_by_overlap(members_df, shingles_df, config))
    if members_df.isEmpty():
        return empty_table(members_df.sparkSession, _LINKS)

    def count_blocks(weight: Column) -> Column:
        return ceil(F.sum(weight) / tile_shingles)

    weight = col("size") + _MEMBER_WEIGHT
    grid_shape = count_blocks(when(_is_outside_hub_component(), weight)).alias(
        "rows"
    ), count_blocks(weight).alias("columns")
    grid_df = members_df.groupBy("crowd").agg(*grid_shape)
    members_df = (
        Lookup.of(grid_df.where(isnotnull("rows")), "crowd")
        .join(members_df)
        .join(shingles_df, "node")
    )

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        df = df.withColumn(hash_axis, pmod(xxhash64("node"), f"{hash_axis}s"))
        df = df.withColumn(
            replicate_axis, explode(sequence(lit(0), col(f"{replicate_axis}s") - 1))
        )
        return df.select(
            "crowd",
            "row",
            "column",
            lit(hash_axis == "row").alias("is_left"),
            "root",
            "shingles",
        )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _tile_links(
            tile.filter(tile["is_left"]),
            tile.filter(pc.invert(tile["is_left"])),
            config,
        )

    tiles_df = assign_tiles(
        members_df.where(_is_outside_hub_component()), "row", "column"
    ).union(assign_tiles(members_df, "column", "row"))
    return tiles_df.groupBy("crowd", "row", "column").applyInArrow(compare_tile, _LINKS)


def _is_outside_hub_component() -> Column:
    return col("root") != col("crowd")


def _filter_multi_component_buckets(members_df: DataFrame) -> DataFrame:
    return Lookup.of(
        members_df.where(_is_outside_hub_component()).select("crowd").distinct(),
        "crowd",
    ).join(members_df, "semi")


def _filter_by_overlap(
    members_df: DataFrame, shingles_df: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Keep members that share enough shingles with other components to allow a link, and add their `size`."""
    nodes_df = members_df.select("node", "root").distinct().join(shingles_df, "node")
    nodes_df = checkpoint(nodes_df.withColumn("size", F.size("shingles").cast("long")))
    exploded_df = nodes_df.select(
        "node", "root", "size", explode("shingles").alias("shingle")
    )
    shingle_flags_df = exploded_df.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("is_shared")
    )
    shared_df = Lookup.of(
        shingle_flags_df.where("is_shared").select("shingle"), "shingle"
    ).join(exploded_df, "semi")
    counts_df = shared_df.groupBy("node", "size").agg(count("*").alias("shared"))

    size, n_shared = col("size"), col("shared")
    members_df = checkpoint(
        members_df.join(
            counts_df.where(config.is_link(n_shared, size, n_shared)), "node"
        )
    )
    min_size_lookup = Lookup.of(
        members_df.groupBy("crowd").agg(F.min("size").alias("smallest")), "crowd"
    )
    return min_size_lookup.join(members_df).where(
        config.is_link(n_shared, size, col("smallest"))
    )


def _tile_links(left: pa.Table, right: pa.Table, config: MinHashConfig) -> pa.Table:
    sizes = [
        pc.list_value_length(side["shingles"]).to_numpy().astype(np.int64)
        for side in (left, right)
    ]
    overlap_counts = _intersection_sizes(
        left["shingles"].combine_chunks(), right["shingles"].combine_chunks()
    )
    is_linked = config.is_link(overlap_counts, sizes[0][:, None], sizes[1])

    roots = np.concatenate([left["root"].to_numpy(), right["root"].to_numpy()])
    merged_roots = roots.copy()
    for row in np.flatnonzero(is_linked.any(axis=1)):
        linked_roots = np.unique(
            np.append(merged_roots[len(left) :][is_linked[row]], merged_roots[row])
        )
        if len(linked_roots) > 1:
            merged_roots[np.isin(merged_roots, linked_roots)] = linked_roots[0]
    return pa.table({"root": roots, "other_root": merged_roots}).filter(
        pa.array(roots != merged_roots)
    )


def _intersection_sizes(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute the intersection size of every left/right pair of sets by multiplying indicator matrices."""
    values = [side.flatten().to_numpy() for side in (left, right)]
    shared_values = np.intersect1d(*values)
    sparse_entries = []
    for side, flat_values in zip((left, right), values):
        match_indices, columns = find_sorted(shared_values, flat_values)
        sparse_entries.append(
            (len(side), pc.list_parent_indices(side).to_numpy()[match_indices], columns)
        )

    def build_block(
        start: int, height: int, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        width = min(_COLUMNS_PER_PRODUCT, len(shared_values) - start)
        in_block = (columns >= start) & (columns < start + width)
        block = np.zeros((height, width), np.float32)
        block[rows[in_block], columns[in_block] - start] = 1
        return block

    overlap_counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_values), _COLUMNS_PER_PRODUCT):
        overlap_counts += (
            build_block(start, *sparse_entries[0])
            @ build_block(start, *sparse_entries[1]).T
        ).astype(np.int64)
    return overlap_counts
