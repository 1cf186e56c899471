"""Revenue time series and growth reports.

Invoices are pre-aggregated by client and month or day. This bounds each client's window partition
or map by the number of months or days, regardless of how many invoices the client has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    map_from_entries,
    max_by,
    struct,
    try_element_at,
    when,
    year,
)

from ledgerflow.functions.dates import month_of, to_utc_date, year_month
from ledgerflow.functions.money import (
    growth_percent,
    money_sum,
    coalesce_zero,
    to_wide_decimal,
)
from ledgerflow.operators.frames import reindex_by_values, union_all
from ledgerflow.plans.ledger import Ledger
from ledgerflow.policy import REPORTING_PERIOD, Period, month_start
from ledgerflow.storage.scratch import checkpoint


def compute_monthly_totals(
    ledger: Ledger, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Sum `total` by client and `month` within the period, omitting months without invoices."""
    month = month_of("start_date").alias("month")
    return ledger.during(period).per_client(
        money_sum("total").alias("total"), by=[month]
    )


def build_monthly_totals_map(monthly_totals: DataFrame) -> DataFrame:
    """Collect monthly totals into one row per client, with `totals` mapping each month to its total."""
    totals_map = map_from_entries(collect_list(struct("month", "total")))
    return monthly_totals.groupBy("client_id").agg(totals_map.alias("totals"))


def compute_monthly_growth(
    ledger: Ledger,
    period: Period = REPORTING_PERIOD,
    zero_every_first_month: bool = False,
) -> DataFrame:
    """Compute each client's monthly total and the change from its previous billed month.

    A client's first month has no prior value. Its growth metrics are 0 for the lowest client id (the
    report's first row) and null for all other clients, unless `zero_every_first_month` is set.
    """
    monthly_totals = compute_monthly_totals(ledger, period)
    starts_at_zero = isnull("previous")
    if not zero_every_first_month:
        monthly_totals = checkpoint(monthly_totals)
        starts_at_zero &= (
            col("client_id") == monthly_totals.select(F.min("client_id")).scalar()
        )
    total = col("total")
    previous = col("previous")
    client_window = Window.partitionBy("client_id").orderBy("month")
    return monthly_totals.withColumn("previous", lag(total).over(client_window)).select(
        "client_id",
        "client_name",
        year_month("month").alias("year_month"),
        "total",
        to_wide_decimal(when(starts_at_zero, 0).otherwise(total - previous)).alias(
            "mom_delta"
        ),
        when(starts_at_zero, 0.0)
        .otherwise(growth_percent(total, previous))
        .alias("mom_growth_pct"),
    )


def calendar_growth(ledger: Ledger, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Compute each billed client's MoM and YoY growth for every calendar month in the period."""
    series = build_monthly_totals_map(compute_monthly_totals(ledger, period))
    series = series.withColumn("month", explode(period.months()))

    def get_total(months_back: int) -> Column:
        month = add_months("month", -months_back)
        return when(
            month >= month_start(period.first),
            coalesce_zero(try_element_at("totals", month)),
        )

    return series.select(
        "client_id",
        year_month("month").alias("year_month"),
        to_wide_decimal(get_total(0)).alias("total"),
        to_wide_decimal(get_total(0) - get_total(1)).alias("mom_delta"),
        growth_percent(get_total(0), get_total(12)).alias("yoy_growth_pct"),
        to_wide_decimal(
            get_total(0) + coalesce_zero(get_total(1)) + coalesce_zero(get_total(2))
        ).alias("trailing_total"),
    )


def build_revenue_bridge(
    ledger: Ledger, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Split each month's revenue change into gained clients, lost clients, expansion and contraction."""
    with_lags = compute_monthly_totals(ledger, period).withColumn(
        "lag", explode(lit([0, 1]))
    )
    month_pairs = with_lags.groupBy(
        "client_id", add_months("month", "lag").alias("month")
    ).agg(
        F.max(when(col("lag") == 0, col("total"))).alias("now"),
        F.max(when(col("lag") == 1, col("total"))).alias("before"),
    )
    current, previous = col("now"), col("before")
    movements = {
        "opening": previous,
        "gained": when(previous.isNull(), current),
        "lost": when(current.isNull(), -previous),
        "expansion": when(current > previous, current - previous),
        "contraction": when(current < previous, current - previous),
        "closing": current,
    }
    totals = month_pairs.groupBy("month").agg(
        *(F.sum(expr).alias(name) for name, expr in movements.items())
    )
    bridge = reindex_by_values(totals, "month", period.months()).where(
        col("month") > period.first
    )
    return bridge.select(
        year_month("month").alias("year_month"),
        *(to_wide_decimal(coalesce_zero(name)).alias(name) for name in movements),
    )


def compute_signup_cohorts(
    ledger: Ledger, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute monthly billed client counts and revenue for each signup-year cohort."""
    invoices = ledger.during(period).invoices.withColumn(
        "month", month_of("start_date")
    )
    monthly_totals = invoices.groupBy("client_id", "month").agg(
        money_sum("total").alias("total")
    )
    client_cohorts = ledger.clients.select(
        "client_id", year("start_date").alias("cohort_year")
    ).dropna()

    cohort_sizes = client_cohorts.groupBy("cohort_year").agg(
        count("*").alias("cohort_size")
    )
    cohort_totals = (
        monthly_totals.join(client_cohorts, "client_id")
        .groupBy("cohort_year", "month")
        .agg(count("*").alias("n_billed"), F.sum("total").alias("total"))
    )
    cohort_months = cohort_sizes.withColumn("month", explode(period.months()))
    cohort_months = cohort_months.join(
        cohort_totals, ["cohort_year", "month"], "left"
    ).fillna({"n_billed": 0})
    return cohort_months.select(
        "cohort_year",
        year_month("month").alias("year_month"),
        "cohort_size",
        "n_billed",
        to_wide_decimal(coalesce_zero("total")).alias("total"),
        (col("n_billed") / col("cohort_size")).alias("billed_share"),
    )


def find_restated_months(
    closed: Ledger, current: Ledger, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the monthly client totals that differ between the `closed` and `current` ledgers."""

    def get_totals(ledger: Ledger, alias: str) -> DataFrame:
        return compute_monthly_totals(ledger, period).select(
            "client_id", "month", col("total").alias(alias)
        )

    joined = get_totals(closed, "old_total").join(
        get_totals(current, "new_total"), ["client_id", "month"], "full"
    )
    old_total = col("old_total")
    new_total = col("new_total")
    change_kind = (
        when(old_total.isNull(), "added")
        .when(new_total.isNull(), "removed")
        .otherwise("changed")
    )
    return joined.where(~old_total.eqNullSafe(new_total)).select(
        "client_id",
        year_month("month").alias("year_month"),
        old_total,
        new_total,
        to_wide_decimal(coalesce_zero(new_total) - coalesce_zero(old_total)).alias(
            "delta"
        ),
        change_kind.alias("change_kind"),
    )


def revenue_by_tier_as_of(
    invoices: DataFrame, client_records: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute monthly revenue by the client's latest received tier as of the invoice date.

    The as-of join unions daily totals with tier updates and forward-fills the tier for each client,
    which avoids the row explosion of a range join.
    """
    daily_totals = (
        invoices.where(period.contains("start_date"))
        .groupBy("client_id", col("start_date").alias("day"))
        .agg(count("*").alias("n_invoices"), F.sum("total").alias("total"))
    )
    tier_updates = (
        client_records.where(isnotnull("client_id") & isnotnull("tier"))
        .withColumn("day", greatest(to_utc_date("received_at"), lit(period.first)))
        .where(period.contains("day"))
        .groupBy("client_id", "day")
        .agg(max_by("tier", struct("received_at", "record_id")).alias("tier"))
    )
    updates_first_window = Window.partitionBy("client_id").orderBy(
        "day", isnull("tier")
    )
    timeline = union_all([daily_totals, tier_updates])
    timeline = timeline.withColumn(
        "tier", last("tier", ignorenulls=True).over(updates_first_window)
    )
    return (
        timeline.where(isnotnull("n_invoices"))
        .groupBy(year_month("day").alias("year_month"), "tier")
        .agg(F.sum("n_invoices").alias("n_invoices"), money_sum("total").alias("total"))
    )
