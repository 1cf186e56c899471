"""Business settings: the reporting period, pricing rules and report thresholds."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, split, when

from ledgerflow.functions.dates import DateFormat
from ledgerflow.functions.money import money_sum


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month `month_offset` months after `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the period starts on {self.first}, after its end on {self.last}"
            )

    def contains(self, date_col: str) -> Column:
        return col(date_col).between(self.first, self.last)

    def months(self) -> Column:
        """Return an array column with the first day of each month that overlaps the period."""
        month_count = (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )
        month_starts = ",".join(
            month_start(self.first, offset).isoformat() for offset in range(month_count)
        )
        return split(lit(month_starts), ",").cast("array<date>")


@dataclass(frozen=True)
class Pricing:
    """Price multipliers per shipment type, applied after at most one rerouting step.

    Types without a rate, including whitespace-padded or misspelled ones, are charged list price.
    """

    rates: Mapping[str, Decimal] = field(default_factory=dict)
    reroutes: Mapping[str, str] = field(default_factory=dict)

    @property
    def scale(self) -> int:
        """The decimal scale needed to store a repriced amount without rounding."""
        return 2 + max(
            [0, *(-rate.as_tuple().exponent for rate in self.rates.values())]
        )

    def rate_of(self, shipment_type: str) -> Decimal:
        return self.rates.get(
            self.reroutes.get(shipment_type, shipment_type), Decimal(1)
        )

    def price(self) -> Column:
        """Return an expression for an invoice's `total` with these pricing rules applied."""
        rate_exprs = [
            when(col("shipment_type") == shipment_type, self.rate_of(shipment_type))
            for shipment_type in sorted({*self.rates, *self.reroutes})
        ]
        return (
            col("total") * coalesce(*rate_exprs, lit(Decimal(1)))
            if rate_exprs
            else col("total")
        )

    def spend(self) -> Column:
        """Return an aggregate expression that sums `price` over a group of invoices."""
        return money_sum(self.price(), self.scale)


# The standard offer: price multipliers per shipment type and proposed reroutes.
STANDARD_RATES = {
    "GROUND": Decimal("0.8"),
    "FREIGHT": Decimal("0.7"),
    "2DAY": Decimal("0.5"),
}
STANDARD_REROUTES = {"EXPRESS": "GROUND"}

LIST_PRICE = Pricing()
DISCOUNTED = Pricing(STANDARD_RATES)
REROUTED = Pricing(STANDARD_RATES, STANDARD_REROUTES)

# Default report scope, and the thresholds above which savings are flagged.
REPORTING_PERIOD = Period(date(2024, 1, 1), date(2025, 12, 31))
TOP_COUNT = 5
SAVINGS_PERCENT_THRESHOLD = Decimal(50)
SAVINGS_AMOUNT_THRESHOLD = Decimal(500_000)


@dataclass(frozen=True)
class Policy:
    """Configuration for a billing run.

    `trim_codes` trims whitespace from IDs and shipment types. `extra_date_forms` are tried after
    the built-in date formats. `own_date_conventions` infers each date column's format from its
    values (e.g. day-first order or month names) instead of using the built-in formats.
    """

    period: Period = REPORTING_PERIOD
    rates: Mapping[str, Decimal] = field(default_factory=STANDARD_RATES.copy)
    reroutes: Mapping[str, str] = field(default_factory=STANDARD_REROUTES.copy)
    top_count: int = TOP_COUNT
    percent_limit: Decimal = SAVINGS_PERCENT_THRESHOLD
    amount_limit: Decimal = SAVINGS_AMOUNT_THRESHOLD
    trim_codes: bool = False
    extra_date_forms: Sequence[DateFormat] = ()
    own_date_conventions: bool = False

    @property
    def discounted(self) -> Pricing:
        return Pricing(self.rates)

    @property
    def rerouted(self) -> Pricing:
        return Pricing(self.rates, self.reroutes)

    @classmethod
    def from_json(cls, text: str) -> Policy:
        """Parse a JSON object with any subset of the policy fields; `period` is a pair of ISO dates."""
        settings = json.loads(text, parse_float=Decimal)
        if "period" in settings:
            settings["period"] = Period(*map(date.fromisoformat, settings["period"]))
        if "rates" in settings:
            settings["rates"] = {
                name: Decimal(rate) for name, rate in settings["rates"].items()
            }
        if "extra_date_forms" in settings:
            settings["extra_date_forms"] = tuple(
                map(DateFormat, settings["extra_date_forms"])
            )
        return cls(**settings)


DEFAULT_POLICY = Policy()
