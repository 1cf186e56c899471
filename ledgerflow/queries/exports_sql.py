"""DuckDB SQL reference implementations of the export queries."""

from ledgerflow.queries.inputs_sql import (
    CLIENT_ID_PATTERN,
    CLIENT_NAME_PATTERN,
    INVOICE_ID_PATTERN,
    SHIPMENT_TYPE_PATTERN,
    amount,
    ascii_upper,
    dates_cte,
    first_non_null_aggs,
    matches,
    name,
    status,
    strip,
    total,
)

CLIENT_VERSIONS = f"""
exported(version_no, row_id, client_id, client_name, status, opened, tier) AS (
    SELECT 1, row_id, client_id, client_name, status, created_at, NULL FROM client_export_v1
    UNION ALL SELECT 2, row_id, id, name, NULL, acct_open_date, tier FROM client_export_v2
    UNION ALL SELECT 3, row_id, customer_key, display_name, active_flag, signup_ts, NULL
    FROM client_export_v3),
{dates_cte("SELECT opened FROM exported")},
versions AS (
    SELECT version_no, row_id, client_id, client_name, {status("status")} AS status,
        day AS start_date, tier
    FROM exported LEFT JOIN dates ON opened = raw)"""

UNION_CLIENT_VERSIONS = f"WITH {CLIENT_VERSIONS} SELECT * FROM versions"

NORMALIZE_NAMES = f"""WITH {CLIENT_VERSIONS}
SELECT version_no, row_id, {matches("e.client_name", CLIENT_NAME_PATTERN)} AS is_valid,
    CASE WHEN is_valid THEN {name("e.client_name")} END AS client_name
FROM exported e"""

CLIENT_VERSION_DIFF = f"""WITH {CLIENT_VERSIONS}
SELECT id AS client_id,
    bool_or(version_no = 1) AS in_v1, bool_or(version_no = 2) AS in_v2,
    bool_or(version_no = 3) AS in_v3,
    count(DISTINCT {ascii_upper(strip("client_name"))}) > 1 AS name_differs,
    count(DISTINCT status) > 1 AS status_differs, count(DISTINCT start_date) > 1 AS date_differs
FROM (
    SELECT *, {strip("client_id")} AS id FROM versions WHERE {matches("client_id", CLIENT_ID_PATTERN)}
    QUALIFY row_number() OVER (PARTITION BY version_no, id ORDER BY row_id) = 1)
GROUP BY id"""

STANDARDIZE_DATES = f"""WITH {dates_cte("SELECT issued_on FROM invoice_export")}
SELECT row_id, day AS start_date, form_no, strftime(day, '%Y-%m') AS year_month
FROM invoice_export LEFT JOIN dates ON issued_on = raw"""

VALIDATE_INVOICE_EXPORT = f"""WITH {dates_cte("SELECT issued_on FROM invoice_export")}
SELECT row_id,
    CASE WHEN NOT {matches("inv_no", INVOICE_ID_PATTERN)} THEN 'bad_invoice_id'
        WHEN NOT {matches("account", CLIENT_ID_PATTERN)} THEN 'bad_client_id'
        WHEN NOT {matches("bill_to", CLIENT_NAME_PATTERN)} THEN 'bad_name' ELSE 'ok' END AS verdict,
    inv_no AS invoice_id, account AS client_id, day AS start_date,
    {amount("subtotal")} AS subtotal, {amount("tax")} AS tax, {amount("total")} AS total,
    CASE WHEN {matches("ship_mode", SHIPMENT_TYPE_PATTERN)} THEN ship_mode END AS shipment_type
FROM invoice_export LEFT JOIN dates ON issued_on = raw"""

RECOVER_AMOUNTS = rf"""
SELECT row_id, column_name, text, {amount("plain")} AS amount
FROM (
    SELECT row_id, column_name, text, replace({strip("text")}, '$', '') AS bare,
        CASE WHEN bare LIKE '(%)' THEN '-' || bare[2:-2] ELSE bare END AS number,
        CASE WHEN regexp_full_match(number, '-?(\d+|\d\d?\d?(\.\d\d\d)+),\d\d?')
                THEN replace(replace(number, '.', ''), ',', '.')
            WHEN regexp_full_match(number, '-?\d\d?\d?(,\d\d\d)+(\.\d+)?') THEN replace(number, ',', '')
            ELSE number END AS plain
    FROM invoice_export UNPIVOT (text FOR column_name IN (subtotal, tax, total))
    WHERE {amount("text")} IS NULL)"""

CURRENCY_EXPOSURE = f"""
SELECT strftime(start_date, '%Y-%m') AS year_month, code AS currency, count(*) AS n_invoices,
    {total()} AS total
FROM (
    SELECT {first_non_null_aggs("start_date, total", "row_id")},
        first(code ORDER BY row_id) FILTER (total IS NOT NULL) AS code
    FROM ({VALIDATE_INVOICE_EXPORT})
    JOIN (SELECT row_id, {ascii_upper(strip("currency"))} AS code FROM invoice_export) USING (row_id)
    WHERE verdict = 'ok' GROUP BY invoice_id)
WHERE code <> 'USD' GROUP BY 1, 2"""
