"""Cluster near-duplicates using MinHash LSH and large-star/small-star connected components.

1. Texts with identical shingle sets collapse into one node, so exact duplicates add no further work.
2. Nodes that match on a band share a bucket. A small bucket emits all pairs as candidates; a large
   one pairs each member with its hub, the member with the most collisions across large buckets.
3. Candidate pairs with sufficiently similar signatures are verified on the full shingle sets.
4. Verified edges are merged into connected components. Where a large bucket still spans several
   components, `crowds` finds the remaining edges with an exact search.

Shingle sets are stored and shuffled only for candidate nodes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from ledgerflow.llm.arrays import find_sorted, from_binary, to_lists
from ledgerflow.llm.crowds import find_large_bucket_links
from ledgerflow.llm.rows import ROW_KEY, with_row_key
from ledgerflow.llm.shingles import SKETCH_SCHEMA, MinHashConfig
from ledgerflow.llm.stars import find_connected_components
from ledgerflow.llm.texts import map_batches, map_texts, text_hash
from ledgerflow.operators.joins import Lookup
from ledgerflow.storage.scratch import checkpoint, stage

_PAIR_SCHEMA = "hub bigint, node bigint"
# Small enough for a slice's shingles to stay in the CPU cache across all hash functions.
_SLICE_BYTES = 1 << 19


def find_near_duplicates(
    docs: DataFrame,
    resemblance: MinHashConfig = MinHashConfig(),
    small_bucket: int = 8,
    tile_shingles: int = 1 << 19,
) -> DataFrame:
    """Assign each row of `docs` to a connected component of near-duplicates.

    Output columns: doc_id, text_hash, n_shingles, component_id, n_copies and kept.

    `component_id` is the smallest id in the component, `n_copies` is its row count, and `kept` marks
    its first document. Null ids sort last, and the text hash breaks ties between equal ids. Duplicate
    rows get identical results. A text that is null or has no words matches nothing, and long texts
    are not truncated. Other columns are ignored, and empty input returns no rows.

    `small_bucket` and `tile_shingles` only control how the work is split; they do not affect recall.
    """
    texts = docs.select("doc_id", text_hash(), "text")
    sketches = stage(map_texts(texts, resemblance.sketch, SKETCH_SCHEMA, _SLICE_BYTES))
    nodes = _deduplicate_sketches(sketches)

    small_bucket_pairs, hub_pairs = _find_candidate_pairs(nodes, small_bucket)
    pairs = small_bucket_pairs.union(
        hub_pairs.where(col("hub") != col("node"))
    ).distinct()
    pairs = checkpoint(
        _filter_pairs(
            pairs, nodes, "signature", partial(_signatures_agree, resemblance)
        )
    )
    shingle_sets = _compute_shingle_sets(
        pairs.union(hub_pairs), nodes, texts, resemblance
    )
    roots = find_connected_components(
        _filter_pairs(
            pairs, shingle_sets, "shingles", partial(_sets_are_similar, resemblance)
        )
    )

    root_lookup = Lookup.of_stored(roots, "node")
    members = _with_component_root(
        hub_pairs.toDF("node", "member"), root_lookup
    ).select(col("root").alias("crowd"), "member")
    members = checkpoint(
        _with_component_root(members.toDF("crowd", "node").distinct(), root_lookup)
    )
    extra_edges = checkpoint(
        find_large_bucket_links(members, shingle_sets, resemblance, tile_shingles)
    )
    if not extra_edges.isEmpty():
        root_lookup = Lookup.of_stored(
            find_connected_components(roots.union(extra_edges)), "node"
        )
    return _assign_document_components(
        sketches,
        _with_component_root(
            nodes.select("node", "fingerprint", "first", "n_rows"), root_lookup
        ),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per component found by `find_near_duplicates`, preserving all columns.

    Repeated rows are deduplicated too, except those without words, which never count as duplicates.
    """
    duplicates = find_near_duplicates(docs, **options).where(col("n_copies") > 1)
    key_counts = duplicates.groupBy(*ROW_KEY, "kept").count()
    duplicate_keys = Lookup.of(
        key_counts.where(~col("kept") | (col("count") > 1)).drop("count"), *ROW_KEY
    )
    deduplicated = duplicate_keys.join(with_row_key(docs), "anti", null_safe=True)
    repeated_canonical_keys = duplicate_keys.where(col("kept"))
    if not repeated_canonical_keys.rows.isEmpty():
        deduplicated = deduplicated.union(
            repeated_canonical_keys.restrict(with_row_key(docs)).dropDuplicates(
                list(ROW_KEY)
            )
        )
    return deduplicated.select("row.*")


def _dedup_order() -> Column:
    return struct(isnull("doc_id").alias("has_no_id"), *ROW_KEY)


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one `node` id per distinct shingle set, with its sketch, `first` document and `n_rows`."""
    by_fingerprint = sketches.where(col("n_shingles") > 0).groupBy("fingerprint")
    sketch_columns = (first(name).alias(name) for name in ("signature", "buckets"))
    nodes = by_fingerprint.agg(
        F.min(_dedup_order()).alias("first"),
        count("*").alias("n_rows"),
        *sketch_columns,
    )
    return stage(nodes.withColumn("node", monotonically_increasing_id()))


def _find_candidate_pairs(
    nodes: DataFrame, small_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Return all pairs within small buckets, and the (hub, member) pairs of large buckets."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = (
        members.groupBy("bucket").agg(count("*").alias("size")).where(col("size") > 1)
    )
    members = checkpoint(Lookup.of(bucket_sizes, "bucket").join(members))

    small_bucket_groups = members.where(col("size") <= small_bucket).groupBy("bucket")
    bucket_nodes = small_bucket_groups.agg(
        array_sort(collect_list("node")).alias("nodes")
    )
    small_bucket_pairs = bucket_nodes.select(explode("nodes").alias("hub"), "nodes")
    later_nodes = F.filter("nodes", lambda node: node > col("hub"))
    small_bucket_pairs = small_bucket_pairs.select(
        "hub", explode(later_nodes).alias("node")
    )

    large_buckets = members.where(col("size") > small_bucket)
    with_centrality = large_buckets.withColumn(
        "centrality", F.sum("size").over(Window.partitionBy("node"))
    )
    hubs = with_centrality.groupBy("bucket").agg(
        F.max(struct("centrality", "node")).node.alias("hub")
    )
    return small_bucket_pairs, checkpoint(
        Lookup.of(hubs, "bucket").join(large_buckets).select("hub", "node").distinct()
    )


def _compute_shingle_sets(
    pairs: DataFrame, nodes: DataFrame, texts: DataFrame, resemblance: MinHashConfig
) -> DataFrame:
    """Rescan the texts to compute `shingles` for each `node` that appears in a pair."""
    candidate_nodes = pairs.select(
        explode(array("hub", "node")).alias("node")
    ).distinct()
    candidate_keys = nodes.join(candidate_nodes, "node").select(
        "node", "first.doc_id", "first.text_hash"
    )
    candidate_texts = (
        Lookup.of(candidate_keys, *ROW_KEY)
        .join(texts, null_safe=True)
        .dropDuplicates(["node"])
    )

    def compute_shingles(column: pa.Array) -> list[pa.Array]:
        return [to_lists(*resemblance.sets(column))]

    return stage(
        map_texts(
            candidate_texts.select("node", "text"),
            compute_shingles,
            "shingles array<bigint>",
        )
    )


def _filter_pairs(
    pairs: DataFrame, nodes: DataFrame, column: str, predicate: Callable
) -> DataFrame:
    """Keep the pairs whose two `column` values satisfy `predicate`.

    Hubs are joined last, with no aggregation afterwards, so Spark can split a skewed hub's partition.
    """
    for endpoint in ("node", "hub"):
        pairs = pairs.join(
            nodes.select("node", column).toDF(endpoint, f"of_{endpoint}"), endpoint
        )

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = pa.array(predicate(batch["of_hub"], batch["of_node"]), pa.bool_())
            yield batch.select(["hub", "node"]).filter(mask)

    return map_batches(pairs, filter_batches, _PAIR_SCHEMA)


def _signatures_agree(
    resemblance: MinHashConfig, left: pa.Array, right: pa.Array
) -> np.ndarray:
    matches = from_binary(left)[0] == from_binary(right)[0]
    return (
        matches.reshape(-1, resemblance.hashes).sum(axis=1)
        >= resemblance.least_agreement
    )


def _sets_are_similar(
    resemblance: MinHashConfig, left: pa.Array, right: pa.Array
) -> list[bool]:
    pairs = zip(
        left.to_numpy(zero_copy_only=False), right.to_numpy(zero_copy_only=False)
    )
    return [
        resemblance.is_link(len(find_sorted(a, b)[0]), len(a), len(b)) for a, b in pairs
    ]


def _with_component_root(df: DataFrame, root_lookup: Lookup) -> DataFrame:
    return root_lookup.join(df, "left").withColumn("root", coalesce("root", "node"))


def _assign_document_components(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    components = nodes.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("n_rows").alias("n_copies")
    )
    duplicates = Lookup.of(components.where(col("n_copies") > 1), "root").join(nodes)
    duplicates = Lookup.of(
        duplicates.select("fingerprint", "leader", "n_copies"), "fingerprint"
    )
    canonical_doc = coalesce("leader", _dedup_order())
    return duplicates.join(
        sketches.select(*ROW_KEY, "n_shingles", "fingerprint"), "left"
    ).select(
        *ROW_KEY,
        "n_shingles",
        canonical_doc.doc_id.alias("component_id"),
        coalesce("n_copies", lit(1)).alias("n_copies"),
        (canonical_doc == _dedup_order()).alias("kept"),
    )
