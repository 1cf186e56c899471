"""Who the largest clients are."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import add_months, col, desc, lag, when

from ledgerflow.functions.dates import year_month
from ledgerflow.functions.money import safe_divide
from ledgerflow.operators.ordered import (
    GroupSum,
    RunningSum,
    position,
    add_window_measures,
)
from ledgerflow.plans.growth import compute_monthly_totals
from ledgerflow.plans.ledger import Ledger
from ledgerflow.policy import (
    DISCOUNTED,
    LIST_PRICE,
    REPORTING_PERIOD,
    TOP_COUNT,
    Period,
    Pricing,
)


def compute_client_totals(ledger: Ledger, pricing: Pricing = LIST_PRICE) -> DataFrame:
    """What each client spends under a pricing, over all dates and with credit notes counted in."""
    return ledger.per_client(pricing.spend().alias("total"))


def largest_first(clients: DataFrame, amount: str = "total") -> DataFrame:
    return clients.orderBy(desc(amount), "client_id")


def get_top_clients(
    ledger: Ledger, pricing: Pricing = LIST_PRICE, count: int = TOP_COUNT
) -> DataFrame:
    """The clients that spend most. Each task keeps its own best few, so nothing is fully sorted."""
    return largest_first(compute_client_totals(ledger, pricing)).limit(count)


def revenue_ranking(ledger: Ledger) -> DataFrame:
    """All clients with their total and `rank_no`; ties go to the lower id."""
    return _add_rank(compute_client_totals(ledger), "total", "rank_no")


def discounted_ranking(ledger: Ledger, pricing: Pricing = DISCOUNTED) -> DataFrame:
    """All clients ranked by spend under a pricing, beside their rank at list price."""
    totals = ledger.per_client(
        pricing.spend().alias("total"), LIST_PRICE.spend().alias("plain")
    )
    return _add_rank(
        _add_rank(totals, "total", "rank_no"), "plain", "plain_rank_no"
    ).drop("plain")


def revenue_concentration(
    ledger: Ledger,
    a_share: Decimal = Decimal("0.8"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Each paying client's share of revenue, the share down to it, and its class.

    A client is in class A while those ahead of it hold less than `a_share`, and so on for B and C.
    """
    totals = compute_client_totals(ledger).where(col("total") > 0).drop("client_name")
    order = [-col("total"), "client_id"]
    totals = add_window_measures(
        totals, [], order, so_far=RunningSum("total"), whole=GroupSum("total")
    )
    ahead = col("so_far") - col("total")
    whole = col("whole")
    abc_class = when(ahead < whole * a_share, "A").when(ahead < whole * b_share, "B")
    return totals.select(
        "client_id",
        "total",
        safe_divide("total", whole).alias("share"),
        safe_divide("so_far", whole).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def get_monthly_top_clients(
    ledger: Ledger, period: Period = REPORTING_PERIOD, count: int = TOP_COUNT
) -> DataFrame:
    """Each month's largest clients, with their rank among all clients in the month before."""
    ranked = _add_rank(
        compute_monthly_totals(ledger, period), "total", "rank_no", by=["month"]
    )
    months = Window.partitionBy("client_id").orderBy("month")
    follows = lag("month").over(months) == add_months("month", -1)
    ranked = ranked.withColumn(
        "previous_rank_no", when(follows, lag("rank_no").over(months))
    )
    return ranked.where(col("rank_no") <= count).select(
        year_month("month").alias("year_month"),
        "rank_no",
        "client_id",
        "client_name",
        "total",
        "previous_rank_no",
    )


def _add_rank(
    clients: DataFrame, amount: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    return add_window_measures(
        clients, by, [-col(amount), "client_id"], **{name: position()}
    )
