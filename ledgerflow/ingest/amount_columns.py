"""Infer the amount columns of invoice files by testing subtotal + tax = total, ignoring headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    flatten,
    get,
    isnotnull,
    struct,
    transform,
    when,
)

from ledgerflow.functions.money import (
    money_sum,
    coalesce_zero,
    parse_amount,
    to_wide_decimal,
)
from ledgerflow.ingest.intake import data_lines, has_extra_fields
from ledgerflow.ingest.loading import LoadedFeeds
from ledgerflow.ingest.standardize import get_valid_lines, role_index
from ledgerflow.operators.joins import Lookup
from ledgerflow.schema import INVOICES

_POSITION_COLUMNS = ("subtotal_no", "tax_no", "total_no")


def infer_amount_columns(feeds: LoadedFeeds, threshold_percent: int = 80) -> DataFrame:
    """Infer each invoice file's subtotal, tax and total columns, and report the amount not loaded.

    A column triple matches a row if subtotal + tax = total and abs(tax) < abs(subtotal). The triple
    with the most matches, leftmost on ties, is accepted if it matches strictly more than
    `threshold_percent` of the rows. `missed_total` sums the inferred total over valid lines that load
    with a null total: the amount lost when that column's header is not `total`.
    """
    invoice_files = feeds.layouts.where(col("feed") == INVOICES).select(
        "width",
        "header_line_no",
        "screens",
        role_index("total").alias("loaded_index"),
        col("counts")[0].n_tested.alias("n_rows"),
    )
    lines_df = data_lines(feeds.landing, invoice_files, [INVOICES]).where(
        ~has_extra_fields()
    )
    amounts_df = lines_df.select("file_path", _extract_amounts().alias("amounts"))
    triples_df = amounts_df.select(
        "file_path", explode(_find_matching_triples()).alias("triple")
    )
    best_triple = F.min(struct(-col("count"), "triple")).triple.alias("triple")
    file_matches = (
        triples_df.groupBy("file_path", "triple").count().groupBy("file_path")
    )
    file_matches = invoice_files.rows.join(
        file_matches.agg(best_triple, F.max("count").alias("n_fitting")),
        "file_path",
        "left",
    )
    accepted_triple = when(
        col("n_fitting") * 100 > col("n_rows") * threshold_percent, col("triple")
    )
    file_matches = Lookup.of(
        file_matches.withColumn("triple", accepted_triple).fillna(0, "n_fitting"),
        "file_path",
    )

    valid_lines_df = get_valid_lines(
        feeds.landing, file_matches.where(isnotnull("triple")), INVOICES
    )
    valid_lines_df = valid_lines_df.where(
        parse_amount(get("fields", "loaded_index")).isNull()
    )
    inferred_total = parse_amount(get("fields", col("triple.total_no") - 1))
    missed_totals_df = valid_lines_df.groupBy("file_path").agg(
        money_sum(inferred_total).alias("missed")
    )
    return file_matches.rows.join(missed_totals_df, "file_path", "left").select(
        "file_path",
        "n_rows",
        "n_fitting",
        "triple.*",
        to_wide_decimal(coalesce_zero("missed")).alias("missed_total"),
    )


def _extract_amounts() -> Column:
    """Extract the position and value of each amount field, so that the triple search skips text fields."""

    def to_indexed_amount(field: Column, index: Column) -> Column:
        return struct((index + 1).alias("no"), parse_amount(field).alias("value"))

    return F.filter(
        transform("fields", to_indexed_amount),
        lambda amount: amount["value"].isNotNull(),
    )


def _find_matching_triples() -> Column:
    def find_triples_for_pair(subtotal: Column, tax: Column) -> Column:
        def is_matching_total(total: Column) -> Column:
            return (
                total["value"] == subtotal["value"] + tax["value"]
            ) & ~total.no.isin(subtotal.no, tax.no)

        def build_triple(total: Column) -> Column:
            return struct(
                *(
                    amount.no.alias(name)
                    for amount, name in zip((subtotal, tax, total), _POSITION_COLUMNS)
                )
            )

        return transform(F.filter("amounts", is_matching_total), build_triple)

    def find_triples_for_subtotal(subtotal: Column) -> Column:
        tax_candidates = F.filter(
            "amounts", lambda tax: F.abs(tax["value"]) < F.abs(subtotal["value"])
        )
        return flatten(
            transform(tax_candidates, lambda tax: find_triples_for_pair(subtotal, tax))
        )

    return flatten(transform("amounts", find_triples_for_subtotal))
