"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the minimum of itself and its neighbours under a newly seeded hash
order, then rewrites the edges between the remaining nodes. The graph shrinks by a constant factor
each time, so even a long chain takes a logarithmic number of progressively cheaper iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ledgerflow.operators.joins import Lookup
from ledgerflow.storage.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` label of each `node` linked to another node in a two-column edge list."""
    edges = _normalize_edges(edges.toDF("node", "other"))
    labels = edges.toDF("node", "component").limit(0)
    mappings: list[Lookup] = []
    while not edges.isEmpty():
        mappings.append(
            Lookup.of(_build_contraction_mapping(edges, seed=len(mappings)), "node")
        )
        for _ in ("one end", "the other end"):
            edges = (
                mappings[-1]
                .join(edges)
                .select("other", "component")
                .toDF("node", "other")
            )
        edges = _normalize_edges(edges)

    # Compose from the smallest graph back to the largest, so that each mapping is joined only once.
    for index, mapping in enumerate(reversed(mappings)):
        labels = mapping.rows if index == 0 else _compose_mappings(mapping.rows, labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return checkpoint(
        edges.where(col("node") != col("other")).select(*endpoints).distinct()
    )


def _build_contraction_mapping(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("id")
        )

    min_endpoint = least(sort_key("node"), sort_key("other")).alias("lower_end")
    endpoints = edges.select(
        explode(array("node", "other")).alias("node"), min_endpoint
    )
    return endpoints.groupBy("node").agg(F.min("lower_end").id.alias("component"))


def _compose_mappings(mapping: DataFrame, next_mapping: DataFrame) -> DataFrame:
    """Relabel the components of `mapping` with `next_mapping`, leaving unmatched ones unchanged."""
    joined = Lookup.of(next_mapping.toDF("component", "final"), "component").join(
        mapping, "left"
    )
    return joined.select("node", coalesce("final", "component").alias("component"))
