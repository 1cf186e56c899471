"""Predict an invoice's shipment type from its amount and its client's shipping history.

The model is naive Bayes with a per-client prior and price offset:

    log amount = shipment type mean + client offset + Gaussian noise

All parameters derive from counts and sums per client and type, so training is a single aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    lit,
    ln,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from ledgerflow.functions.billing import SHIPMENT_TYPES
from ledgerflow.learning.scored import ModelResult
from ledgerflow.operators.joins import Lookup
from ledgerflow.storage.scratch import checkpoint, checkpoint_and_aggregate, stage

# Pseudo-count, in invoices, used to smooth each client's estimates toward the global priors.
_PRIOR_STRENGTH = 3.0
_MIN_VARIANCE = 0.01


@dataclass(frozen=True)
class _GlobalPriors:
    """Parameters shared by all clients: each type's share and mean log amount, and the noise variance."""

    shares: dict[str, float]
    levels: dict[str, float]
    variance: float


def predict_shipment_types(invoices_df: DataFrame, cutoff_date: date) -> ModelResult:
    """Train on invoices with a valid type dated before `cutoff_date`, and predict all the others.

    Accuracy is measured on the predicted invoices that have a valid type.
    """
    shipment_type = col("shipment_type")
    known_type = when(shipment_type.isin(*SHIPMENT_TYPES), shipment_type)
    is_train = known_type.isNotNull() & (col("start_date") < cutoff_date).eqNullSafe(
        True
    )
    invoices_df = stage(
        invoices_df.select(
            "invoice_id",
            "client_id",
            known_type.alias("known_type"),
            ln(F.abs(coalesce("total", "subtotal"))).alias("size"),
            is_train.alias("is_example"),
        )
    )
    stats_df = checkpoint(
        invoices_df.where("is_example")
        .groupBy("client_id", "known_type")
        .agg(
            F.count("*").alias("n"),
            F.count("size").alias("n_sized"),
            F.sum("size").alias("size"),
            (var_pop("size") * F.count("size")).alias("scatter"),
        )
    )
    priors = _estimate_global_priors(stats_df)
    profile_lookup = Lookup.of(_build_client_profiles(stats_df, priors), "client_id")
    predictions_df = profile_lookup.join(
        invoices_df.where(~col("is_example")), "left"
    ).select(
        "invoice_id", "known_type", _most_likely_type(priors).alias("predicted_type")
    )
    accuracy = avg((col("known_type") == col("predicted_type")).cast("int"))
    predictions_df, accuracy = checkpoint_and_aggregate(predictions_df, accuracy)
    return ModelResult(predictions_df, {"accuracy": accuracy})


def _estimate_global_priors(stats_df: DataFrame) -> _GlobalPriors:
    totals_df = stats_df.groupBy("known_type").agg(
        F.sum("n").alias("n"),
        try_divide(F.sum("size"), F.sum("n_sized")).alias("level"),
        F.sum("scatter").alias("scatter"),
        F.sum(greatest(col("n_sized") - 1, lit(0))).alias("freedom"),
    )
    type_stats = totals_df.fillna(0).collect()
    counts = dict.fromkeys(SHIPMENT_TYPES, 1) | {
        row.known_type: row.n + 1 for row in type_stats
    }
    pooled_variance = sum(row.scatter for row in type_stats) / max(
        sum(row.freedom for row in type_stats), 1
    )
    return _GlobalPriors(
        shares={name: count / sum(counts.values()) for name, count in counts.items()},
        levels=dict.fromkeys(SHIPMENT_TYPES, 0.0)
        | {row.known_type: row.level for row in type_stats},
        variance=max(pooled_variance, _MIN_VARIANCE),
    )


def _build_client_profiles(stats_df: DataFrame, priors: _GlobalPriors) -> DataFrame:
    """Return each client's invoice `counts` by type and its log price offset from the global means."""
    known_type = col("known_type")
    type_mean = coalesce(
        *(when(known_type == name, level) for name, level in priors.levels.items())
    )
    residual_sum = F.sum(col("size") - col("n_sized") * type_mean)
    counts = (F.sum(when(known_type == name, col("n"))) for name in SHIPMENT_TYPES)
    return stats_df.groupBy("client_id").agg(
        array(*counts).alias("counts"),
        (residual_sum / (F.sum("n_sized") + _PRIOR_STRENGTH)).alias("level"),
    )


def _most_likely_type(priors: _GlobalPriors) -> Column:
    """Return the type with the highest posterior, omitting the terms for an unknown client or amount."""

    def score_type(index: int, name: str) -> Column:
        log_prior = ln(
            zeroifnull(col("counts")[index]) + _PRIOR_STRENGTH * priors.shares[name]
        )
        residual = zeroifnull(col("size") - zeroifnull("level") - priors.levels[name])
        score = log_prior - residual * residual / (2 * priors.variance)
        return struct(score.alias("score"), lit(name).alias("type"))

    return greatest(
        *(score_type(index, name) for index, name in enumerate(SHIPMENT_TYPES))
    ).type
