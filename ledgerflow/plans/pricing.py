"""Client spend and savings under discount and shipment rerouting scenarios."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, lit, when

from ledgerflow.functions.billing import shipment_type_label
from ledgerflow.functions.money import money_sum, safe_divide, to_wide_decimal
from ledgerflow.operators.frames import union_all
from ledgerflow.operators.joins import Lookup
from ledgerflow.plans.ledger import Ledger
from ledgerflow.policy import (
    SAVINGS_AMOUNT_THRESHOLD,
    LIST_PRICE,
    SAVINGS_PERCENT_THRESHOLD,
    REROUTED,
    Pricing,
)


def reprice(invoices: DataFrame, offer: Pricing = REROUTED) -> DataFrame:
    """Add each invoice's routed shipment type and discounted total under `offer`."""
    priced = invoices.withColumns(
        {
            "routed_type": col("shipment_type"),
            "discounted_total": to_wide_decimal(offer.price(), offer.scale),
        }
    )
    return priced.replace(dict(offer.reroutes), subset="routed_type")


def savings(
    ledger: Ledger, offer: Pricing = REROUTED, baseline: Pricing = LIST_PRICE
) -> DataFrame:
    """Compute each client's savings under `offer` relative to `baseline` in a single aggregation."""
    totals = ledger.per_client(
        baseline.spend().alias("old_total"), offer.spend().alias("discounted_total")
    )
    savings_amount = to_wide_decimal(
        col("old_total") - col("discounted_total"), max(offer.scale, baseline.scale)
    )
    # Zero savings on a negative total gives -0.0; adding zero normalizes it to 0.0.
    savings_pct = safe_divide("savings", "old_total") * 100 + 0.0
    return totals.withColumn("savings", savings_amount).withColumn(
        "percent_savings", savings_pct
    )


def over_percent(
    client_savings: DataFrame, threshold: Decimal = SAVINGS_PERCENT_THRESHOLD
) -> DataFrame:
    """Filter to clients saving strictly more than `threshold` percent, comparing exact amounts."""
    margin = col("savings") * 100 - col("old_total") * threshold
    old_total = col("old_total")
    return client_savings.where(
        ((old_total > 0) & (margin > 0)) | ((old_total < 0) & (margin < 0))
    )


def over_amount(
    client_savings: DataFrame, threshold: Decimal = SAVINGS_AMOUNT_THRESHOLD
) -> DataFrame:
    """Filter to clients saving strictly more than `threshold`."""
    return client_savings.where(col("savings") > threshold)


def compute_savings_breakdown(ledger: Ledger, offer: Pricing = REROUTED) -> DataFrame:
    """Break down each client's savings by discount, with all rerouted shipments combined."""

    def sum_savings(*shipment_types: str) -> Column:
        savings_amount = when(
            col("shipment_type").isin(*shipment_types), col("total") - offer.price()
        )
        return money_sum(savings_amount, offer.scale)

    discount_aggs = [
        sum_savings(name).alias(f"{shipment_type_label(name)}_savings")
        for name in offer.rates
        if name not in offer.reroutes
    ]
    client_savings = ledger.per_client(
        *discount_aggs,
        sum_savings(*offer.reroutes).alias("reroute_savings"),
        sum_savings(*offer.rates, *offer.reroutes).alias("savings"),
    )
    reroute_share = safe_divide("reroute_savings", "savings") + 0.0
    return client_savings.drop("client_name").withColumn("reroute_share", reroute_share)


def price_scenarios(ledger: Ledger, rules: DataFrame) -> DataFrame:
    """Compute each client's spend under every scenario in `rules`.

    `rules` has columns `scenario`, `shipment_type`, `reroute_to` and `rate`. A client's spend is its
    overall total plus, for each type with a rule, that type's total times (rate - 1). This lets the
    rules join to a few pre-aggregated rows per client instead of to individual invoices.
    """
    totals_by_type = ledger.per_client(
        F.sum("total").alias("total"), by=["shipment_type"]
    )
    rollup_totals = totals_by_type.groupingSets(
        [["client_id", "shipment_type"], ["client_id"]], "client_id", "shipment_type"
    ).agg(
        (grouping("shipment_type") == 1).alias("is_whole"),
        F.sum("total").alias("amount"),
    )

    weights = Lookup.of(_build_scenario_weights(rules), "is_whole", "shipment_type")
    scale = 2 + rules.schema["rate"].dataType.scale
    priced = (
        weights.join(rollup_totals, null_safe=True)
        .groupBy("scenario", "client_id")
        .agg(
            money_sum(when(col("is_whole"), col("amount"))).alias("old_total"),
            money_sum(col("amount") * col("weight"), scale).alias("new_total"),
        )
    )
    return priced.withColumn(
        "savings", to_wide_decimal(col("old_total") - col("new_total"), scale)
    )


def _build_scenario_weights(rules: DataFrame) -> DataFrame:
    """Build weights per scenario: 1 for a client's overall total and rate - 1 for each priced type."""
    routes = rules.select(
        "scenario",
        "shipment_type",
        coalesce("reroute_to", "shipment_type").alias("priced_as"),
    )
    rates = rules.select(
        "scenario",
        col("shipment_type").alias("priced_as"),
        (col("rate") - 1).alias("weight"),
    )
    type_weights = routes.join(rates, ["scenario", "priced_as"]).drop("priced_as")
    total_weights = rules.select("scenario", lit(Decimal(1)).alias("weight")).distinct()
    return union_all(
        [
            type_weights.withColumn("is_whole", lit(False)),
            total_weights.withColumn("is_whole", lit(True)),
        ]
    )
