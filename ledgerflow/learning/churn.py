"""Predict the churn risk of recently billed clients: the probability of no invoices next quarter.

The model is trained on earlier quarters, whose outcome is known at scoring time. Features describe
each client at the start of a quarter, and the label is 1 if it was not billed in that quarter.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    datediff,
    explode,
    lit,
    log1p,
    months_between,
    struct,
    when,
    zeroifnull,
)

from ledgerflow.functions.dates import month_of
from ledgerflow.learning.scored import ModelResult
from ledgerflow.plans.ledger import Ledger
from ledgerflow.policy import Period, month_start
from ledgerflow.storage.scratch import checkpoint_and_aggregate

_MONTHS_PER_QUARTER = 3
_RECENT_MONTHS = 6
_HISTORY_MONTHS = 12
_TRAINING_QUARTERS = 4


def predict_churn_risk(ledger: Ledger, quarter_start: date) -> ModelResult:
    """Predict the churn `risk` of each client billed in the six months before the month of `quarter_start`.

    `churned` is the actual outcome and is used only for the ROC AUC metric: the probability that a
    churned client has a higher risk than a retained one.
    """
    quarter_starts = [
        month_start(quarter_start, -_MONTHS_PER_QUARTER * lag)
        for lag in range(_TRAINING_QUARTERS + 1)
    ]
    is_train = col("start") < quarter_starts[0]
    churn_rates = struct(
        avg(when(is_train, col("label"))).alias("earlier"),
        avg(when(~is_train, col("label"))).alias("now"),
    )
    features_df, churn_rates = checkpoint_and_aggregate(
        _build_client_features(ledger, quarter_starts), churn_rates
    )

    scored_df = features_df.where(~is_train)
    if _has_both_classes(churn_rates.earlier):
        model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(
            features_df.where(is_train)
        )
        scored_df = model.transform(scored_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        scored_df = scored_df.withColumn("risk", lit(churn_rates.earlier or 0.0))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = evaluator.evaluate(scored_df) if _has_both_classes(churn_rates.now) else None
    result_df = scored_df.select(
        "client_id", (col("label") == 1).alias("churned"), "risk"
    )
    return ModelResult(result_df, {"area_under_roc": auc})


def _has_both_classes(churn_rate: float | None) -> bool:
    return churn_rate is not None and 0 < churn_rate < 1


def _build_client_features(ledger: Ledger, quarter_starts: list[date]) -> DataFrame:
    """Build recently billed clients' `features` from before each `start`, and `label` from that quarter."""
    period = Period(
        month_start(min(quarter_starts), -_HISTORY_MONTHS),
        month_start(max(quarter_starts), _MONTHS_PER_QUARTER),
    )
    monthly_df = ledger.during(period).per_client(
        count("*").alias("n_invoices"),
        F.min("start_date").alias("first_day"),
        F.max("start_date").alias("last_day"),
        by=[month_of("start_date").alias("month")],
    )
    monthly_df = monthly_df.withColumn("start", explode(lit(quarter_starts)))
    months_ago = months_between("start", "month")

    def value_in_lookback(months_back: int, column: str) -> Column:
        return when(months_ago.between(1, months_back), col(column))

    def count_invoices(months_back: int) -> Column:
        return zeroifnull(F.sum(value_in_lookback(months_back, "n_invoices")))

    last_invoice_date = F.max(value_in_lookback(_HISTORY_MONTHS, "last_day"))
    inactive_days = datediff("start", last_invoice_date)
    active_days = (
        datediff(
            last_invoice_date, F.min(value_in_lookback(_HISTORY_MONTHS, "first_day"))
        )
        + 30
    )
    missed_invoices = inactive_days * count_invoices(_HISTORY_MONTHS) / active_days
    invoice_counts = map(
        count_invoices, (1, _MONTHS_PER_QUARTER, _RECENT_MONTHS, _HISTORY_MONTHS)
    )
    features_df = monthly_df.groupBy("client_id", "start").agg(
        array(
            *map(log1p, (inactive_days, active_days, missed_invoices, *invoice_counts))
        ).alias("features"),
        (~bool_or(months_ago.between(1 - _MONTHS_PER_QUARTER, 0)))
        .cast("double")
        .alias("label"),
        (count_invoices(_RECENT_MONTHS) > 0).alias("is_recent"),
    )
    return features_df.where("is_recent").withColumn(
        "features", array_to_vector("features")
    )
