"""Assign documents to shards balanced by bytes, tokens and rows, co-locating identical texts.

This is vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011):
groups are processed in descending size, and each goes to the shard whose remaining capacity has the
highest dot product with its load. The few skewed groups are placed first. The rest are hashed into
partitions (lanes), each of which packs its own share of the remaining capacity in parallel.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    first,
    greatest,
    isnotnull,
    lit,
    octet_length,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

from ledgerflow.session import get_shuffle_partitions
from ledgerflow.storage.folders import escape_glob_path
from ledgerflow.storage.scratch import checkpoint, stage

ROW_OVERHEAD_BYTES = 16
# Weight of each load dimension in the dot product; bytes take priority when they conflict.
LOAD_WEIGHTS = {"bytes": 1.0, "tokens": 0.25, "rows": 0.03}
_LOAD_COLUMNS = list(LOAD_WEIGHTS)
_PLACEMENT_SCHEMA = (
    "lane int, group bigint, part bigint, shard int, rows bigint, rows_before bigint"
)
_MIN_LANE_ROWS_PER_SHARD = 100
_MAX_LANE_ROWS = 2_000_000
_SWEEP_GROUPS_PER_SHARD = 20


def stored_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null) plus the per-row overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame, shards: int, token_count: Column | None = None
) -> DataFrame:
    """Assign each row of `docs` a `shard` and a `slot` within it, both contiguous from 0.

    `token_count` defaults to the row's word count. Identical texts share a shard, as do all null
    texts, unless the group exceeds a shard's capacity, in which case it is split by id.
    Duplicate rows and all columns are preserved, except that existing `shard` or `slot` columns
    are replaced. A text is never split, even if it exceeds its shard's capacity. With fewer groups
    than shards, some shards stay empty. Empty input returns no rows.

    Texts are shuffled once, and each task gets one contiguous range of slots per shard.
    """
    token_count = (
        regexp_count("text", lit(r"\S+")) if token_count is None else token_count
    )
    keys = [xxhash64("text").alias("group"), xxhash64("doc_id").alias("member")]
    loads = stored_size(), coalesce(token_count, lit(0)), lit(1)
    row_loads = stage(
        docs.select(
            *keys,
            *(c.cast("long").alias(name) for c, name in zip(loads, _LOAD_COLUMNS)),
        )
    )
    totals = np.array(
        [
            max(total or 0, 1)
            for total in row_loads.groupBy().sum(*_LOAD_COLUMNS).collect()[0]
        ],
        float,
    )
    n_lanes = _choose_lane_count(
        get_shuffle_partitions(docs.sparkSession), totals[-1], shards
    )

    skewed = broadcast(
        _find_skewed_groups(row_loads, totals, grain=8 * max(shards, n_lanes))
    )
    parts = _assign_lanes(row_loads, skewed, n_lanes).groupBy(
        "lane", "group", "part", "share"
    )
    plan = _plan_shards(
        stage(parts.agg(*(F.sum(name).alias(name) for name in _LOAD_COLUMNS))),
        totals,
        shards,
    )

    # Each part's plan row is shuffled to the same partition as its documents and sorts before them.
    df = _assign_lanes(
        docs.drop("shard", "slot").select(*keys, struct("*").alias("row")),
        skewed,
        n_lanes,
    )
    combined = plan.unionByName(df, allowMissingColumns=True).repartitionById(
        n_lanes, "lane"
    )
    part_window = Window.partitionBy("lane", "group", "part").orderBy("member")
    running_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    shard = first("shard").over(running_window).alias("shard")
    slot = (
        first("first_slot").over(running_window)
        + count("member").over(running_window)
        - 1
    ).alias("slot")
    return (
        combined.select("row", shard, slot)
        .where(isnotnull("row"))
        .select("row.*", "shard", "slot")
    )


def write_shards(
    docs: DataFrame, path: str, shards: int, token_count: Column | None = None
) -> DataFrame:
    """Write `assign_shards` output to the new directory `path` as Parquet partitioned by shard; read it back."""
    assigned = assign_shards(docs, shards, token_count)
    writer = assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard")
    writer.parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(assigned.schema).parquet(
        escape_glob_path(path)
    )


def place(loads: np.ndarray, free_capacity: np.ndarray) -> np.ndarray:
    """Return a shard for each row of `loads`, subtracting the load from its row of `free_capacity` in place.

    Both arrays are in units of a shard's capacity. After the largest groups, the rest are placed in
    several passes of descending size, so a shard overloaded in one dimension can still receive groups
    that rebalance it. Ties go to the earlier group and the lower shard.
    """
    weighted = loads * list(LOAD_WEIGHTS.values())
    largest, remaining = np.split(
        np.argsort(-weighted.sum(axis=1), kind="stable"), [len(free_capacity)]
    )
    n_passes = max(1, len(loads) // (len(free_capacity) * _SWEEP_GROUPS_PER_SHARD))
    assignments = np.empty(len(loads), np.int32)
    for group in np.concatenate(
        [largest, *(remaining[i::n_passes] for i in range(n_passes))]
    ).tolist():
        assignments[group] = shard = (free_capacity @ weighted[group]).argmax()
        free_capacity[shard] -= loads[group]
    return assignments


def _choose_lane_count(n_partitions: int, n_rows: float, shards: int) -> int:
    """Choose enough lanes to bound task memory, but few enough that each can balance all shards."""
    preferred_lanes = min(
        n_partitions, int(n_rows) // (shards * _MIN_LANE_ROWS_PER_SHARD)
    )
    return max(preferred_lanes, ceil(n_rows / _MAX_LANE_ROWS))


def _find_skewed_groups(
    row_loads: DataFrame, totals: np.ndarray, grain: int
) -> DataFrame:
    """Return the groups with over 1/grain of any load total. There are fewer than 3 * grain of them."""
    share = greatest(
        *(F.sum(name) / total for name, total in zip(_LOAD_COLUMNS, totals.tolist()))
    )
    groups = row_loads.groupBy("group").agg(
        share.alias("share"), F.ceil(share * grain).alias("parts")
    )
    return checkpoint(groups.where(col("parts") > 1))


def _assign_lanes(df: DataFrame, skewed: DataFrame, n_lanes: int) -> DataFrame:
    """Add `part`, a salt that splits skewed groups so no task is overloaded, and each part's `lane`."""
    salt = coalesce(pmod("member", "parts"), lit(0))
    df = df.join(skewed, "group", "left").withColumn("part", salt)
    return df.withColumn(
        "lane", pmod(pmod("group", n_lanes) + col("part"), n_lanes).cast("int")
    )


def _plan_shards(parts: DataFrame, totals: np.ndarray, shards: int) -> DataFrame:
    """Compute the `shard` and `first_slot` of each (group, part)."""
    capacity = totals / shards
    free_capacity = np.ones((shards, len(_LOAD_COLUMNS)))
    skewed = parts.where(isnotnull("share")).toArrow().to_pandas()
    # Place a group as one item if it fits in a shard; otherwise place each part separately.
    items = skewed.groupby(
        [
            "group",
            skewed["part"].where(skewed["share"] * shards > 1, -1).rename("piece"),
        ]
    )
    item_shards = place(items[_LOAD_COLUMNS].sum().to_numpy() / capacity, free_capacity)
    preassigned = dict(
        zip(zip(skewed["group"], skewed["part"]), item_shards[items.ngroup()].tolist())
    )
    free_capacity = np.maximum(free_capacity, 1e-12)
    quota = free_capacity / free_capacity.sum(axis=0)

    def pack_lane(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["group", "part"], ignore_index=True)
        unskewed = pdf["share"].isna().to_numpy()
        loads = pdf.loc[unskewed, _LOAD_COLUMNS].to_numpy() / capacity
        # Rotate the shard order per lane so that small imbalances do not accumulate across lanes.
        shard_order = np.roll(np.arange(shards), pdf["lane"][0])
        shard_ids = np.empty(len(pdf), np.int32)
        shard_ids[unskewed] = shard_order[
            place(loads, quota[shard_order] * loads.sum(axis=0))
        ]
        shard_ids[~unskewed] = [
            preassigned[key]
            for key in zip(pdf["group"][~unskewed], pdf["part"][~unskewed])
        ]
        rows_before = pdf.groupby(shard_ids)["rows"].cumsum() - pdf["rows"]
        return pdf[["lane", "group", "part", "rows"]].assign(
            shard=shard_ids, rows_before=rows_before
        )

    placements = stage(
        parts.groupBy("lane").applyInPandas(pack_lane, _PLACEMENT_SCHEMA)
    )
    row_counts = placements.groupBy("lane", "shard").agg(F.sum("rows").alias("rows"))
    offset = F.sum("rows").over(Window.partitionBy("shard").orderBy("lane")) - col(
        "rows"
    )
    placements = placements.join(
        row_counts.select("lane", "shard", offset.alias("origin")), ["lane", "shard"]
    )
    first_slot = (col("origin") + col("rows_before")).alias("first_slot")
    return placements.select("lane", "group", "part", "shard", first_slot)
