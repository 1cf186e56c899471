"""Rules for inferring a column's role from its values.

The rules are mutually exclusive, so a line can be encoded as one letter per field: its *shape*.
Lines with the same shape are equivalent for all file-level decisions, and even a very large file
has few distinct shapes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, repeat, when

from ledgerflow.functions.billing import (
    CLIENT_ID_PATTERN,
    CLIENT_NAME_PATTERN,
    INVOICE_ID_PATTERN,
    SHIPMENT_TYPE_PATTERN,
    STATUS_PATTERN,
)
from ledgerflow.functions.columns import typed_literal
from ledgerflow.functions.csv_fields import classify_fields, count_fields
from ledgerflow.functions.dates import DateFormat, date_pattern
from ledgerflow.schema import CLIENTS, FEEDS, INVOICES

NO_RULE = "."


@dataclass(frozen=True)
class InferenceRule:
    """A column inference rule, with one regex for each feed it applies to.

    The rule *fires* on a column if strictly more than `percent` of its cells match.
    """

    name: str
    letter: str
    patterns: Mapping[str, str]
    percent: int = 80


INFERENCE_RULES = (
    InferenceRule("invoice_id", "I", {INVOICES: INVOICE_ID_PATTERN}),
    InferenceRule("client_id", "C", dict.fromkeys(FEEDS, CLIENT_ID_PATTERN)),
    InferenceRule("shipment_type", "T", {INVOICES: SHIPMENT_TYPE_PATTERN}),
    InferenceRule("currency", "U", {CLIENTS: "(?i:USD)", INVOICES: "USD"}),
    InferenceRule("status", "S", {CLIENTS: STATUS_PATTERN}),
    InferenceRule("client_name", "N", dict.fromkeys(FEEDS, CLIENT_NAME_PATTERN)),
    # The lookahead lets amounts and free text fail fast, before the long alternation is tried.
    InferenceRule(
        "start_date",
        "D",
        dict.fromkeys(FEEDS, rf"(?=\w++[-/ ])(?:{date_pattern()})"),
        percent=40,
    ),
)

# An id rule is skipped while any column has its name. A row filter rule drops non-matching rows.
ID_RULES = ("invoice_id", "client_id")
ROW_FILTER_RULES = {
    "invoice_id": INVOICE_ID_PATTERN,
    "client_id": CLIENT_ID_PATTERN,
    "client_name": CLIENT_NAME_PATTERN,
}


def rule_shape(
    line: Column, feed: Column, more_dates: Sequence[DateFormat] = ()
) -> Column:
    """Encode each field as the letter of its matching rule, e.g. "ICD...T" for a typical invoice.

    `more_dates` lists date formats to recognize in addition to the built-in ones.
    """

    def build_feed_shape(feed_name: str) -> Column:
        patterns = {
            rule.letter: rule.patterns[feed_name]
            for rule in INFERENCE_RULES
            if feed_name in rule.patterns
        }
        if more_dates:
            patterns["D"] += f"|(?=[^\\n0-9]*+[0-9])(?:{date_pattern(more_dates)})"
        return when(feed == feed_name, classify_fields(line, patterns, NO_RULE))

    return coalesce(*map(build_feed_shape, FEEDS))


def plain_shape(line: Column, feed: Column) -> Column:
    """Return a shape that encodes only the field count, for callers that need no rule matching."""
    return repeat(lit(NO_RULE), count_fields(line))


def get_rule_by_letter(letter: Column) -> Column:
    """Return the `name` and `percent` of the rule for a shape letter, or null if there is none."""
    rules = {
        rule.letter: {"name": rule.name, "percent": rule.percent}
        for rule in INFERENCE_RULES
    }
    return typed_literal(rules, "map<string, struct<name: string, percent: int>>")[
        letter
    ]


def get_feed_rules(feed: Column) -> Column:
    """Return an array of the names of the rules that apply to a feed."""
    rules_by_feed = {
        name: [rule.name for rule in INFERENCE_RULES if name in rule.patterns]
        for name in FEEDS
    }
    return lookup_by_feed(feed, rules_by_feed)


def lookup_by_feed(feed: Column, values_by_feed: Mapping[str, Sequence[str]]) -> Column:
    """Look up the array for each row's feed in `values_by_feed`."""
    return typed_literal(values_by_feed, "map<string, array<string>>")[feed]
