"""Segment clients by their mix of shipment types."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    struct,
    var_pop,
)

from ledgerflow.functions.billing import shipment_type_label
from ledgerflow.learning.scored import ModelResult
from ledgerflow.session import run_concurrently
from ledgerflow.storage.scratch import checkpoint_and_aggregate

_SHARE_COLUMNS = {
    name: f"{shipment_type_label(name)}_share"
    for name in ("GROUND", "2DAY", "EXPRESS", "FREIGHT")
}


def segment_clients(
    invoices_df: DataFrame, n_segments: int = 4, min_invoices: int = 10, n_init: int = 4
) -> ModelResult:
    """Cluster clients by the share of each shipment type among their invoices.

    K-means can converge to a poor local optimum, so the best of `n_init` runs is kept. The metric is
    the within-cluster sum of squares as a fraction of the total sum of squares.
    """
    shipment_type = col("shipment_type")
    shares = (
        (count_if(shipment_type == name) / count("*")).alias(column)
        for name, column in _SHARE_COLUMNS.items()
    )
    profiles_df = (
        invoices_df.where(isnotnull("client_id") & shipment_type.isin(*_SHARE_COLUMNS))
        .groupBy("client_id")
        .agg(*shares, count("*").alias("n_invoices"))
        .where(col("n_invoices") >= min_invoices)
        .drop("n_invoices")
    )
    total_sum_squares = count("*") * sum(
        var_pop(column) for column in _SHARE_COLUMNS.values()
    )
    stats = struct(count_distinct(*_SHARE_COLUMNS.values()), total_sum_squares)
    profiles_df, (n_distinct_points, total_sum_squares) = checkpoint_and_aggregate(
        profiles_df, stats
    )
    # MLlib fails if it finds fewer distinct initial centroids than segments.
    n_segments = min(n_segments, n_distinct_points)
    if n_segments < 2:
        return ModelResult(
            profiles_df.withColumn("segment", lit(0)), {"unexplained_share": None}
        )

    features_df = profiles_df.withColumn(
        "features", array_to_vector(array(*_SHARE_COLUMNS.values()))
    )
    estimators = (
        KMeans(
            k=n_segments,
            seed=seed,
            initSteps=n_segments,
            maxIter=200,
            predictionCol="segment",
        )
        for seed in range(n_init)
    )
    models = run_concurrently(
        features_df.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return ModelResult(
        best_model.transform(features_df).drop("features"),
        {"unexplained_share": best_model.summary.trainingCost / total_sum_squares},
    )
