"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014).

Both steps rewire edges towards smaller nodes without increasing the edge count, until each component
is a star around its smallest node. Each node's minimum neighbour is aggregated and joined back, so
the neighbours of a high-degree node are never collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from ledgerflow.operators.joins import Lookup
from ledgerflow.storage.scratch import checkpoint


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each non-root `node` to `root`, the smallest node in its component."""
    src, dst = pairs.columns
    edges = _checkpoint_edges(
        pairs.where(col(src) != col(dst)), greatest(src, dst), least(src, dst)
    )
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "root")


def _checkpoint_edges(df: DataFrame, high: Column, low: Column) -> DataFrame:
    return checkpoint(df.select(high.alias("high"), low.alias("low")).distinct())


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add `lowest` to each edge: the minimum of the given endpoint and its neighbours."""
    min_neighbours = Lookup.of(
        edges.groupBy("high").agg(F.min("low")).toDF(endpoint, "lowest"), endpoint
    )
    return min_neighbours.join(edges, "left").withColumn(
        "lowest", coalesce("lowest", endpoint)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _checkpoint_edges(
        _with_min_neighbour(edges, "low"), col("high"), col("lowest")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _checkpoint_edges(
        _with_min_neighbour(edges, "high"), new_high, col("lowest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("has_smaller"), count("*").alias("degree")
    )
    return nodes.where((col("has_smaller") == 1) & (col("degree") > 1)).count() == 0
