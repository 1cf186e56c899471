"""DuckDB SQL for the cleaning rules and merged tables shared by the other SQL modules.

This module is implemented independently of the Spark code and imports none of it, so the two
implementations can be validated against each other.
"""

CLIENT_ID_PATTERN = "[A-Z][0-9]{5}"
INVOICE_ID_PATTERN = "INV-[A-Z0-9]{7}"
CLIENT_NAME_PATTERN = "[A-Za-z''-]+ [A-Za-z''-]+"
SHIPMENT_TYPE_PATTERN = "2DAY|GROUND|FREIGHT|EXPRESS"
IN_PERIOD = "start_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'"
YEAR_MONTH = "strftime(start_date, '%Y-%m')"
BEFORE_CLOSE = "received_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'"


def strip(expr: str) -> str:
    return (
        rf"regexp_replace({expr}, '^[\t-\r\x{{85}}\pZ]+|[\t-\r\x{{85}}\pZ]+$', '', 'g')"
    )


def ascii_upper(expr: str) -> str:
    return (
        f"translate({expr}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    )


def matches(expr: str, pattern: str) -> str:
    return f"coalesce(regexp_full_match({strip(expr)}, '{pattern}'), false)"


def amount(expr: str) -> str:
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN {matches(expr, number_pattern)} THEN try_cast({strip(expr)} AS DECIMAL(18, 2)) END"


def status(expr: str) -> str:
    return f"""CASE WHEN {matches(expr, "(?i)active|y")} THEN 'ACTIVE'
        WHEN {matches(expr, "(?i)inactive|n")} THEN 'INACTIVE' END"""


def name(expr: str) -> str:
    return f"""array_to_string([upper(run[1]) || lower(run[2:])
        FOR run IN regexp_extract_all({strip(expr)}, '[A-Za-z]+| ')], '')"""


def name_key(expr: str) -> str:
    return f"nullif(lower(regexp_replace({expr}, '[^A-Za-z]', '', 'g')), '')"


def utc_day(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


def total(expr: str = "total", scale: int = 2) -> str:
    return f"coalesce(sum({expr}), 0)::DECIMAL(38, {scale})"


def first_non_null_aggs(columns: str, order_by: str = "record_id") -> str:
    """Build aggregate expressions that select the first non-null value of each column."""
    return ", ".join(
        f"first({column} ORDER BY {order_by}) FILTER ({column} IS NOT NULL) AS {column}"
        for column in columns.split(", ")
    )


def dates_cte(source_query: str) -> str:
    """Build the `dates(raw, form_no, day)` CTE from the `source_query` values that parse as dates."""
    return rf"""
date_forms(form_no, pattern, y, m, d) AS (VALUES
    (0, '(\d{{4}})-(\d\d?)-(\d\d?)(?:[ T](\d\d?):(\d\d?):(\d\d?)(?:\.\d+)?(?:Z|([+-])(\d\d):(\d\d))?)?',
        1, 2, 3),
    (1, '(\d\d?)/(\d\d?)/(\d{{4}})', 3, 1, 2),
    (2, '(\d\d?)/(\d\d?)/(\d\d)', 3, 1, 2),
    (3, '(\d{{4}})/(\d\d?)/(\d\d?) (\d\d?):(\d\d?):(\d\d?)', 1, 2, 3),
    (4, '(\d{{4}})/(\d\d?)/(\d\d?)', 1, 2, 3),
    (5, '(\d\d?)-([A-Za-z]{{3}})-(\d{{4}})', 3, 2, 1),
    (6, '(\d\d?)-([A-Za-z]{{3}})-(\d\d)', 3, 2, 1),
    (7, '([A-Za-z]{{3}}) (\d\d?), (\d{{4}})', 3, 1, 2),
    (8, '(\d\d?)-(\d\d?)-(\d{{4}})', 3, 2, 1)),
date_texts AS (SELECT DISTINCT raw, {strip("raw")} AS text FROM ({source_query}) AS texts(raw)),
date_parts AS (
    SELECT * FROM (
        SELECT raw, form_no, y, m, d, regexp_extract_all(text, '[0-9]+|[A-Za-z]{{3}}') AS part,
            regexp_extract(text, ':.*([+-])(\d\d):(\d\d)$', ['sign', 'h', 'm']) AS zone
        FROM (FROM date_texts WHERE regexp_matches(text, '^\w+[-/ ]\w+[-/,]'))
        JOIN date_forms ON regexp_full_match(text, pattern))
    WHERE coalesce(part[4]::INT < 24 AND part[5]::INT < 60 AND part[6]::INT < 60, true)
        AND zone.h < '24' AND zone.m < '60' AND part[y] <> '0000'),
dates AS (
    SELECT * FROM (
        SELECT raw, form_no, (
            try_strptime(
                CASE WHEN len(part[y]) = 4 THEN '' WHEN part[y] >= '69' THEN '19' ELSE '20' END
                    || part[y] || ' ' || part[m] || ' ' || part[d],
                ['%Y %m %d', '%Y %b %d'])
            + to_minutes(coalesce(part[4]::INT * 60 + part[5]::INT
                - try_cast(zone.sign || zone.h AS INT) * 60
                - try_cast(zone.sign || zone.m AS INT), 0)))::DATE AS day
        FROM date_parts)
    WHERE day IS NOT NULL)"""


CLIENT_FIELDS = "client_name, status, start_date, tier"
INVOICE_FIELDS = "client_id, start_date, subtotal, tax, total, shipment_type"


def ledger(prefix: str = "", condition: str = "true") -> str:
    """Build the `invoices`, `clients`, `model` and `named` CTEs from records matching `condition`."""
    return f"""
{prefix}invoices AS (
    SELECT invoice_id, {first_non_null_aggs(INVOICE_FIELDS)}
    FROM invoice_records WHERE {condition} GROUP BY invoice_id),
{prefix}clients AS (
    SELECT client_id, {first_non_null_aggs(CLIENT_FIELDS)}
    FROM client_records WHERE client_id IS NOT NULL AND {condition} GROUP BY client_id),
{prefix}model AS (
    SELECT i.client_id, c.client_name, i.invoice_id, i.start_date, i.total, i.shipment_type
    FROM {prefix}invoices i LEFT JOIN {prefix}clients c ON i.client_id = c.client_id),
{prefix}named AS (SELECT * FROM {prefix}model WHERE client_name IS NOT NULL)"""


LEDGER_CTES = ledger()
DISCOUNT_RATE = """CASE shipment_type
    WHEN 'GROUND' THEN 0.8 WHEN 'FREIGHT' THEN 0.7 WHEN '2DAY' THEN 0.5 ELSE 1.0 END"""
OFFER_RATE = f"CASE WHEN shipment_type = 'EXPRESS' THEN 0.8 ELSE {DISCOUNT_RATE} END"
WIDE_TOTAL = "total::DECIMAL(30, 2)"
