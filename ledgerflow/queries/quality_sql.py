"""DuckDB SQL implementations of the audit and anomaly detection queries."""

from ledgerflow.queries.inputs_sql import (
    CLIENT_FIELDS,
    IN_PERIOD,
    INVOICE_FIELDS,
    LEDGER_CTES,
    YEAR_MONTH,
    ascii_upper,
    first_non_null_aggs,
    strip,
    total,
    utc_day,
)

_STAGE_COLUMNS = {
    "client_records": f"client_id, {CLIENT_FIELDS}",
    "clients": f"client_id, {CLIENT_FIELDS}",
    "invoice_records": f"invoice_id, {INVOICE_FIELDS}",
    "invoices": f"invoice_id, {INVOICE_FIELDS}",
    "model": "client_id, client_name, invoice_id, start_date, total, shipment_type",
}

STAGE_QUALITY_METRICS = f"WITH {LEDGER_CTES} " + " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, '{column}' AS column_name, count(*) AS n_rows,
        n_rows - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct,
        n_null / nullif(n_rows, 0) AS null_rate FROM {stage}"""
    for stage, columns in _STAGE_COLUMNS.items()
    for column in columns.split(", ")
)

# Unpivot invoice records to one row per non-null value, alongside the value the merge keeps.
_DELIVERED_CTE = f"""
delivered AS (
    SELECT *, first(record_id) OVER in_order AS kept_record_id,
        first(text) OVER in_order AS kept_value
    FROM (
        SELECT record_id, source_file, invoice_id,
            COLUMNS(* EXCLUDE (record_id, source_file, invoice_id, received_at))::VARCHAR
        FROM invoice_records) UNPIVOT (text FOR column_name IN ({INVOICE_FIELDS}))
    WINDOW in_order AS (PARTITION BY invoice_id, column_name ORDER BY record_id))"""

INVOICE_CONFLICTS = f"""WITH {_DELIVERED_CTE}
SELECT invoice_id, column_name, count(DISTINCT text) AS n_values, kept_record_id, kept_value,
    min(record_id) FILTER (text <> kept_value) AS rival_record_id,
    arg_min(text, record_id) FILTER (text <> kept_value) AS rival_value
FROM delivered WHERE invoice_id IS NOT NULL GROUP BY ALL HAVING n_values > 1"""

SOURCE_CONTRIBUTION = f"""WITH {_DELIVERED_CTE},
files AS (
    SELECT source_file, count(*) AS n_records, count(*) FILTER (record_id IN (
        SELECT min(record_id) FROM invoice_records GROUP BY invoice_id)) AS n_first
    FROM invoice_records GROUP BY source_file)
SELECT source_file, n_records, n_first,
    count(*) FILTER (record_id = kept_record_id) AS n_supplied,
    count(*) FILTER (record_id <> kept_record_id AND text = kept_value) AS n_repeated,
    count(*) FILTER (text <> kept_value) AS n_overruled
FROM files LEFT JOIN delivered USING (source_file) GROUP BY ALL"""

DELIVERY_LAG = f"""
SELECT {YEAR_MONTH} AS year_month, count(*) AS n_invoices, count(*) - count(days) AS n_postdated,
    count(*) FILTER (days <= 7) / nullif(count(days), 0) AS within_7_days,
    count(*) FILTER (days <= 30) / nullif(count(days), 0) AS within_30_days,
    count(*) FILTER (days <= 90) / nullif(count(days), 0) AS within_90_days,
    max(days)::INT AS longest_lag
FROM (
    SELECT start_date, CASE WHEN received >= start_date THEN received - start_date END AS days
    FROM (
        SELECT {first_non_null_aggs("start_date")}, {utc_day("min(received_at)")} AS received
        FROM invoice_records GROUP BY invoice_id))
WHERE start_date IS NOT NULL GROUP BY 1"""

UNMATCHED_INVOICES = f"""WITH {LEDGER_CTES}
SELECT client_id,
    CASE WHEN client_id IS NULL THEN 'no_client_id'
        WHEN client_id IN (SELECT client_id FROM clients) THEN 'nameless_client'
        ELSE 'unknown_client' END AS reason,
    n_invoices, total, (
        SELECT c.client_id FROM clients c WHERE client_name IS NOT NULL
            AND c.client_id = {ascii_upper(strip("m.client_id"))}) AS repair_id
FROM (
    SELECT client_id, count(*) AS n_invoices, {total()} AS total
    FROM model WHERE client_name IS NULL GROUP BY client_id) m"""

REVENUE_RECONCILIATION = f"""WITH {LEDGER_CTES},
placed AS (
    SELECT r.total, CASE
        WHEN record_id > min(record_id) OVER (PARTITION BY r.invoice_id)
            THEN CASE WHEN r.invoice_id IS NULL THEN 'lost_without_id' ELSE 'superseded' END
        WHEN client_name IS NULL THEN 'no_named_client'
        WHEN m.start_date IS NULL THEN 'undated'
        WHEN m.{IN_PERIOD} THEN 'reported' ELSE 'outside_window' END AS bucket
    FROM invoice_records r JOIN model m ON r.invoice_id IS NOT DISTINCT FROM m.invoice_id
    WHERE r.total IS NOT NULL)
SELECT bucket, count(total) AS n_records, {total()} AS total
FROM (SELECT unnest(['lost_without_id', 'superseded', 'no_named_client', 'undated',
    'outside_window', 'reported']) AS bucket)
LEFT JOIN placed USING (bucket) GROUP BY bucket"""

AMOUNT_MISMATCHES = f"""
SELECT * EXCLUDE (sources), total::DECIMAL(38, 2) - subtotal - tax AS difference,
    list_unique(sources) > 1 AS is_mixed
FROM (
    SELECT invoice_id, {first_non_null_aggs("client_id, subtotal, tax, total")}, [
        min(record_id) FILTER (subtotal IS NOT NULL), min(record_id) FILTER (tax IS NOT NULL),
        min(record_id) FILTER (total IS NOT NULL)] AS sources
    FROM invoice_records GROUP BY invoice_id)
WHERE difference <> 0"""

DOUBLE_BILLED_INVOICES = f"""WITH {LEDGER_CTES}
SELECT invoice_id, client_id, start_date, total,
    lag(invoice_id) OVER in_order AS previous_invoice_id,
    (start_date - lag(start_date) OVER in_order)::INT AS days_apart
FROM invoices
WHERE invoice_id IS NOT NULL AND client_id IS NOT NULL AND start_date IS NOT NULL AND total > 0
WINDOW in_order AS (PARTITION BY client_id, total ORDER BY start_date, invoice_id)
QUALIFY days_apart <= 7"""

INVOICE_OUTLIERS = f"""WITH {LEDGER_CTES},
charges AS (SELECT invoice_id, client_id, shipment_type, total FROM invoices WHERE total > 0)
SELECT * FROM charges JOIN (
    SELECT client_id, shipment_type, list(total ORDER BY total)[(count(*) + 1) // 2] AS median_total,
        count(*) AS n_invoices
    FROM charges GROUP BY ALL) USING (client_id, shipment_type)
WHERE n_invoices >= 10 AND total > 10 * median_total::DECIMAL(30, 2)"""

APPROX_OVERUSED_IDS = """
SELECT column_name, id_value, count(*) AS n_records
FROM invoice_records UNPIVOT (id_value FOR column_name IN (invoice_id, client_id))
GROUP BY ALL HAVING n_records * 1000 > (SELECT count(*) FROM invoice_records)"""
