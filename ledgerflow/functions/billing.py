"""Validation patterns and normalization for ids, names, statuses and shipment types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    initcap,
    lit,
    nullif,
    regexp_replace,
    translate,
    when,
)

from ledgerflow.functions.columns import as_column
from ledgerflow.functions.text import ascii_lower, matches

# Valid id and name formats, shipment codes, and the accepted aliases for each status.
CLIENT_ID_PATTERN = "[A-Z][0-9]{5}"
INVOICE_ID_PATTERN = "INV-[A-Z0-9]{7}"
CLIENT_NAME_PATTERN = "[A-Za-z'-]+ [A-Za-z'-]+"
SHIPMENT_TYPES = ("2DAY", "GROUND", "FREIGHT", "EXPRESS")
PATTERNS_BY_STATUS = {"ACTIVE": "active|y", "INACTIVE": "inactive|n"}

SHIPMENT_TYPE_PATTERN = "|".join(SHIPMENT_TYPES)
STATUS_PATTERN = f"(?i:{'|'.join(PATTERNS_BY_STATUS.values())})"


def shipment_type_label(shipment_type: str) -> str:
    """Format a shipment type for use in a column name."""
    return shipment_type.lower().replace("2day", "two_day")


def normalize_name(name: Column | str) -> Column:
    """Normalize a name that matches `CLIENT_NAME_PATTERN`.

    Each run of letters is title-cased, and apostrophes and hyphens are removed:
    "o'dral kes-VIN" becomes "ODral KesVin". `initcap` only splits words on spaces, so punctuation
    is temporarily replaced with spaces while an underscore marks the original space.
    """
    spaced_name = translate(
        regexp_replace(name, r"(?U)\A\s*(\S+) (\S+)\s*\z", "$1_ $2"), "'-", "  "
    )
    return translate(initcap(spaced_name), "_ ", " ")


def normalize_status(text: Column | str) -> Column:
    """Map status aliases to ACTIVE or INACTIVE, ignoring case and padding. Other values become null."""
    return coalesce(
        *(
            when(matches(text, f"(?i:{pattern})"), status)
            for status, pattern in PATTERNS_BY_STATUS.items()
        )
    )


def known_shipment_type(text: Column | str) -> Column:
    """Return the original, untrimmed text if it is a valid shipment code, otherwise null."""
    return when(matches(text, SHIPMENT_TYPE_PATTERN), as_column(text))


def name_key(name: Column | str) -> Column:
    """Build a match key from a name's lowercased ASCII letters, or null if it has none."""
    return nullif(ascii_lower(regexp_replace(name, "[^A-Za-z]+", "")), lit(""))
