"""Parse and aggregate monetary amounts. Exact decimals keep sums independent of row order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    try_divide,
    when,
)

from ledgerflow.functions.columns import as_column
from ledgerflow.functions.text import strip, whole
from ledgerflow.schema import MONEY_TYPE

NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def parse_amount(text: Column | str) -> Column:
    """Parse a plain decimal number and round it to cents, with ties rounded away from zero.

    Other text, such as "$5" or "1,234.50", and numbers that overflow `MONEY_TYPE` become null.
    """
    number = regexp_extract(text, whole(f"({NUMBER_PATTERN})"), 1)
    # Check for extreme exponents as a double: rescaling 1e-999999999 as a decimal would hang.
    magnitude = F.abs(number.try_cast("double"))
    return when(magnitude < 1e-3, lit(0).cast(MONEY_TYPE)).when(
        magnitude < 1e17, number.try_cast(MONEY_TYPE)
    )


def parse_formatted_amount(text: Column | str) -> Column:
    """Parse a formatted amount such as "$12.50", "1,234.50", "1.234,50", or "(12.50)" for a credit.

    A comma followed by exactly three digits is treated as a thousands separator.
    """
    signed_text = regexp_replace(replace(strip(text), lit("$")), r"\A\((.*)\)\z", "-$1")
    has_decimal_comma = signed_text.rlike(
        r"\A-?(?:[0-9]+|[0-9]{1,3}(?:\.[0-9]{3})++),[0-9]{1,2}\z"
    )
    has_grouping_commas = signed_text.rlike(
        r"\A-?[0-9]{1,3}(?:,[0-9]{3})++(?:\.[0-9]+)?\z"
    )
    return parse_amount(
        when(has_decimal_comma, translate(signed_text, ",.", "."))
        .when(has_grouping_commas, replace(signed_text, lit(",")))
        .otherwise(signed_text)
    )


def to_wide_decimal(amount: Column, scale: int = 2) -> Column:
    """Cast an amount to the maximum-precision decimal type used for report totals."""
    return amount.cast(f"decimal(38,{scale})")


def coalesce_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(Decimal(0)))


def money_sum(amount: Column | str, scale: int = 2) -> Column:
    """Sum a group's amounts, returning 0 if all of them are null."""
    return to_wide_decimal(coalesce_zero(F.sum(amount)), scale)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def growth_percent(current: Column, previous: Column) -> Column:
    """Compute `(current / previous - 1) * 100`, subtracting first to preserve precision for small changes."""
    # Adding zero turns the -0.0 of an unchanged negative amount into 0.0.
    return safe_divide(current - previous, previous) * 100 + 0.0
