"""Clean text exports with known headers, which need no schema inference."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    equal_null,
    isnotnull,
    lit,
    struct,
    when,
)

from ledgerflow.functions.billing import (
    CLIENT_ID_PATTERN,
    CLIENT_NAME_PATTERN,
    INVOICE_ID_PATTERN,
    known_shipment_type,
    normalize_name,
    normalize_status,
)
from ledgerflow.functions.dates import form_number, parse_date, year_month
from ledgerflow.functions.money import money_sum, parse_amount, parse_formatted_amount
from ledgerflow.functions.text import ascii_lower, ascii_upper, matches, strip
from ledgerflow.operators.frames import union_all
from ledgerflow.operators.merge import keep_first_row, merge_records
from ledgerflow.schema import AMOUNT_COLUMNS, CLIENT_COLUMNS

# Source headers by client export version, in `CLIENT_COLUMNS` order. None marks a missing column.
CLIENT_EXPORT_HEADERS = {
    1: ("client_id", "client_name", "status", "created_at", None),
    2: ("id", "name", None, "acct_open_date", "tier"),
    3: ("customer_key", "display_name", "active_flag", "signup_ts", None),
}
ACCEPTED = "ok"


def stack_client_exports(exports_by_version: Mapping[int, DataFrame]) -> DataFrame:
    """Union the versioned client exports under the standard schema, normalizing statuses and dates.

    Ids, names and tiers are unchanged, and no rows are dropped or merged.
    """

    def align_schema(version: int, export_df: DataFrame) -> DataFrame:
        columns = (
            (col(header) if header else lit(None)).cast("string").alias(column)
            for column, header in zip(CLIENT_COLUMNS, CLIENT_EXPORT_HEADERS[version])
        )
        return export_df.select(lit(version).alias("version_no"), "row_id", *columns)

    combined_df = union_all(
        align_schema(version, export_df)
        for version, export_df in exports_by_version.items()
    )
    return combined_df.withColumns(
        {"status": normalize_status("status"), "start_date": parse_date("start_date")}
    )


def normalize_names(clients_df: DataFrame) -> DataFrame:
    """Flag two-word names as `is_valid` and normalize them. Other names become null."""
    flagged_df = clients_df.withColumn(
        "is_valid", matches("client_name", CLIENT_NAME_PATTERN)
    )
    normalized_name = when(col("is_valid"), normalize_name("client_name"))
    return flagged_df.withColumn("client_name", normalized_name)


def filter_valid_clients(clients_df: DataFrame) -> DataFrame:
    """Keep rows with a valid id and name, and normalize the name."""
    normalized_df = normalize_names(clients_df).where("is_valid").drop("is_valid")
    return normalized_df.where(matches("client_id", CLIENT_ID_PATTERN))


def client_version_diff(combined_df: DataFrame) -> DataFrame:
    """Report which versions contain each valid client id and whether their first rows for it differ."""
    valid_df = combined_df.where(matches("client_id", CLIENT_ID_PATTERN)).select(
        struct(strip("client_id").alias("client_id"), "version_no").alias("listing"),
        "row_id",
        ascii_lower(strip("client_name")).alias("name"),
        "status",
        col("start_date").alias("date"),
    )
    presence_flags = (
        bool_or(col("listing.version_no") == version).alias(f"in_v{version}")
        for version in CLIENT_EXPORT_HEADERS
    )
    diff_flags = (
        (~equal_null(F.min(column), F.max(column))).alias(f"{column}_differs")
        for column in ("name", "status", "date")
    )
    deduplicated_df = keep_first_row(valid_df, "listing", "row_id")
    return deduplicated_df.groupBy(col("listing.client_id").alias("client_id")).agg(
        *presence_flags, *diff_flags
    )


def standardize_dates(df: DataFrame, text_col: str) -> DataFrame:
    """Add `start_date`, `form_no` and `year_month` from `text_col`. All three are null if parsing fails."""
    return df.withColumn("start_date", parse_date(text_col)).withColumns(
        {
            "form_no": when(isnotnull("start_date"), form_number(text_col)),
            "year_month": year_month("start_date"),
        }
    )


def with_validation_status(export_df: DataFrame) -> DataFrame:
    """Add a `verdict` column with each invoice row's first rejection reason, or `ACCEPTED`."""
    validation_status = (
        when(~matches("inv_no", INVOICE_ID_PATTERN), "bad_invoice_id")
        .when(~matches("account", CLIENT_ID_PATTERN), "bad_client_id")
        .when(~matches("bill_to", CLIENT_NAME_PATTERN), "bad_name")
        .otherwise(ACCEPTED)
    )
    return export_df.withColumn("verdict", validation_status)


def validate_invoices(export_df: DataFrame) -> DataFrame:
    """Map an invoice export to the standard schema, keeping every row with its validation status."""
    return with_validation_status(export_df).select(
        "row_id",
        "verdict",
        col("inv_no").alias("invoice_id"),
        col("account").alias("client_id"),
        parse_date("issued_on").alias("start_date"),
        *(parse_amount(column).alias(column) for column in AMOUNT_COLUMNS),
        known_shipment_type("ship_mode").alias("shipment_type"),
    )


def recover_amounts(export_df: DataFrame) -> DataFrame:
    """Return the amounts that fail strict parsing, reparsed as formatted amounts where possible."""
    raw_amounts_df = export_df.unpivot(
        "row_id", list(AMOUNT_COLUMNS), "column_name", "text"
    ).dropna()
    return raw_amounts_df.where(parse_amount("text").isNull()).withColumn(
        "amount", parse_formatted_amount("text")
    )


def currency_exposure(export_df: DataFrame) -> DataFrame:
    """Sum non-USD invoice totals, which reports would treat as dollars, by month and currency.

    As in the reports, only accepted rows are included, merged per invoice. An invoice's currency comes
    from the same row as its total.
    """
    valid_df = (
        with_validation_status(export_df)
        .where(col("verdict") == ACCEPTED)
        .withColumn("total", parse_amount("total"))
    )
    price = when(
        isnotnull("total"),
        struct("total", ascii_upper(strip("currency")).alias("currency")),
    )
    valid_df = valid_df.withColumns(
        {"price": price, "start_date": parse_date("issued_on")}
    )
    invoices_df = merge_records(valid_df, "inv_no", ["price", "start_date"], "row_id")
    non_usd_df = invoices_df.select("start_date", "price.*").where(
        col("currency") != "USD"
    )
    return non_usd_df.groupBy(
        year_month("start_date").alias("year_month"), "currency"
    ).agg(count("*").alias("n_invoices"), money_sum("total").alias("total"))
