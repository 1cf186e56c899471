"""Forecast each client's revenue for the coming months.

A forecast is the client's recent deseasonalized level times the seasonal index of the target month.
The best level estimator differs between active and inactive clients, so all candidates are
backtested on the last months of the history. For each client activity pattern, the candidate with
the lowest absolute error is selected.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_join,
    array_min,
    bool_or,
    coalesce,
    col,
    element_at,
    explode,
    flatten,
    greatest,
    least,
    lit,
    map_keys,
    months_between,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from ledgerflow.functions.dates import month_of, year_month
from ledgerflow.functions.money import money_sum, coalesce_zero, to_wide_decimal
from ledgerflow.learning.scored import ModelResult
from ledgerflow.plans.growth import build_monthly_totals_map
from ledgerflow.plans.ledger import Ledger
from ledgerflow.policy import Period, month_start
from ledgerflow.storage.scratch import checkpoint, checkpoint_and_aggregate

_SEASONALITY_MONTHS = 24
_LEVEL_MONTHS = (2, 3, 6, 12)
_DAMPING_FACTORS = (1.0, 0.9, 0.75, 0.5)


def forecast_revenue(ledger: Ledger, history: Period, horizon: int = 3) -> ModelResult:
    """Forecast the `horizon` months after `history` for the clients billed during it.

    `history` must end on the last day of a month. The metrics are the total absolute errors of the
    forecast and of a naive baseline that repeats each client's last month.
    """
    start = month_start(history.last, 1)
    if (start - history.last).days != 1:
        raise ValueError(
            f"the history must end on the last day of a month, not on {history.last}"
        )
    period = Period(
        min(history.first, month_start(start, -_SEASONALITY_MONTHS)),
        month_start(start, horizon),
    )
    monthly_df = checkpoint(
        ledger.during(period).per_client(
            money_sum("total").alias("total"),
            F.count("*").alias("n_invoices"),
            bool_or(history.contains("start_date")).alias("in_history"),
            by=[month_of("start_date").alias("month")],
        )
    )
    seasonal_indices = _compute_seasonal_indices(
        monthly_df, Period(month_start(start, -_SEASONALITY_MONTHS), history.last)
    )
    series_df = build_monthly_totals_map(monthly_df).join(
        monthly_df.where("in_history"), "client_id", "semi"
    )

    backtest_df = _build_candidate_forecasts(
        series_df, lit(month_start(start, -horizon)), horizon, seasonal_indices
    )
    forecast = col("candidates")[_best_candidate_index(backtest_df)]
    forecast_df = _build_candidate_forecasts(
        series_df, lit(start), horizon, seasonal_indices
    ).withColumn("forecast", forecast)
    errors = struct(
        F.sum(F.abs(col("actual") - col("forecast"))).alias("absolute_error"),
        F.sum(F.abs(col("actual") - col("last_month")))
        .cast("double")
        .alias("last_month_error"),
    )
    forecast_df, errors = checkpoint_and_aggregate(
        forecast_df.drop("candidates", "kind"), errors
    )
    forecast_df = forecast_df.select(
        "client_id", year_month("month").alias("year_month"), "actual", "forecast"
    )
    return ModelResult(forecast_df, errors.asDict())


def _compute_seasonal_indices(monthly_df: DataFrame, period: Period) -> Column:
    """Return an array of each calendar month's invoice count relative to the monthly average.

    Counts are used because a single mistyped amount would skew indices based on totals.
    """
    counts_df = (
        monthly_df.where(period.contains("month"))
        .groupBy("month")
        .agg(F.sum("n_invoices"))
    )
    invoice_counts, year_counts = Counter(), Counter()
    for month, count in counts_df.collect():
        invoice_counts[month.month] += count
        year_counts[month.month] += 1
    monthly_avg = invoice_counts.total() / max(year_counts.total(), 1)
    return lit(
        [
            invoice_counts[m] / year_counts[m] / monthly_avg if year_counts[m] else 1.0
            for m in range(1, 13)
        ]
    )


def _build_candidate_forecasts(
    series_df: DataFrame, start: Column, horizon: int, seasonal_indices: Column
) -> DataFrame:
    """Return the actual total and candidate forecasts per client and month, using levels before `start`."""

    def get_total(month: Column) -> Column:
        return to_wide_decimal(coalesce_zero(try_element_at("totals", month)))

    def get_seasonal_index(month: Column) -> Column:
        return element_at(seasonal_indices, F.month(month))

    def get_deseasonalized_total(months_back: Column) -> Column:
        month = add_months(start, -months_back)
        return get_total(month).cast("double") / get_seasonal_index(month)

    # Exclude the months before a client's first invoice from its history.
    tenure_months = months_between(start, array_min(map_keys("totals"))).cast("int")
    months_back = sequence(
        lit(1), greatest(lit(1), least(tenure_months, lit(max(_LEVEL_MONTHS))))
    )
    series_df = series_df.withColumn(
        "recent", transform(months_back, get_deseasonalized_total)
    )

    windows = [F.slice("recent", 1, n_months) for n_months in _LEVEL_MONTHS]
    levels = array(
        *(estimator(window) for window in windows for estimator in (_median, _mean))
    )
    # `kind` is the client's activity pattern: which of its last three months had revenue, e.g. "101".
    activity_flags = transform(
        F.slice("recent", 1, 3), lambda amount: when(amount != 0, "1").otherwise("0")
    )
    series_df = series_df.withColumns(
        {"levels": levels, "kind": array_join(activity_flags, "")}
    )

    month = col("month")
    forecast_months = explode(
        array(*(add_months(start, offset) for offset in range(horizon)))
    )
    candidates = transform(
        lit(list(_DAMPING_FACTORS)),
        lambda damping: transform(
            "levels", lambda level: level * damping * get_seasonal_index(month)
        ),
    )
    return series_df.withColumn("month", forecast_months).select(
        "client_id",
        "month",
        "kind",
        get_total(month).alias("actual"),
        get_total(add_months(start, -1)).alias("last_month"),
        flatten(candidates).alias("candidates"),
    )


def _best_candidate_index(backtest_df: DataFrame) -> Column:
    """Return the index of the candidate with the lowest backtest error for a row's activity pattern."""
    errors_df = (
        backtest_df.select(
            "kind", "actual", posexplode("candidates").alias("index", "forecast")
        )
        .groupBy("kind", "index")
        .agg(
            F.sum(to_wide_decimal(F.abs(col("actual") - col("forecast")))).alias(
                "error"
            )
        )
    )
    best_indices = (
        errors_df.groupBy("kind")
        .agg(F.min(struct("error", "index"))["index"])
        .collect()
    )
    return coalesce(
        *(when(col("kind") == pattern, index) for pattern, index in best_indices),
        lit(0),
    )


def _mean(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x) / F.size(values)


def _median(values: Column) -> Column:
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        sorted_values[shiftright(size - 1, 1)] + sorted_values[shiftright(size, 1)]
    ) / 2
