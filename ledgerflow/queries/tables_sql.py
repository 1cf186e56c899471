"""DuckDB SQL implementations of the consolidated and persisted tables."""

from ledgerflow.queries.exports_sql import CLIENT_VERSIONS
from ledgerflow.queries.inputs_sql import (
    BEFORE_CLOSE,
    CLIENT_FIELDS,
    CLIENT_ID_PATTERN,
    CLIENT_NAME_PATTERN,
    INVOICE_FIELDS,
    LEDGER_CTES,
    YEAR_MONTH,
    first_non_null_aggs,
    ledger,
    matches,
    name,
    total,
    utc_day,
)

MERGE_CLIENT_RECORDS = f"WITH {LEDGER_CTES} SELECT * FROM clients"
MERGE_INVOICE_RECORDS = f"WITH {LEDGER_CTES} SELECT * FROM invoices"
BILLING_MODEL = f"WITH {LEDGER_CTES} SELECT * FROM model"

ENRICH_INVOICES = f"""WITH {LEDGER_CTES}
SELECT i.*, client_name, status, c.start_date AS start_date_client, tier
FROM invoices i LEFT JOIN clients c ON i.client_id = c.client_id"""

KEEP_FIRST_CLIENT_ROW = f"""
SELECT client_id, {CLIENT_FIELDS}, record_id, count(*) OVER (PARTITION BY client_id) AS n_records
FROM client_records QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY record_id) = 1"""

MERGE_CLIENTS_PREFER_ACTIVE = f"""WITH {LEDGER_CTES}
SELECT client_id, client_name, CASE WHEN was_active THEN 'ACTIVE' ELSE status END AS status,
    start_date, tier, clients.status AS first_status, latest_status
FROM clients LEFT JOIN (
    SELECT client_id, bool_or(status = 'ACTIVE') AS was_active,
        last(status ORDER BY received_at, record_id) AS latest_status
    FROM client_records WHERE status IS NOT NULL GROUP BY client_id) USING (client_id)"""

CLIENT_HISTORY = """
WITH states AS (
    SELECT client_id, received_at,
        last_value(status IGNORE NULLS) OVER so_far AS status,
        last_value(tier IGNORE NULLS) OVER so_far AS tier
    FROM client_records WHERE client_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY client_id ORDER BY received_at, record_id)
    QUALIFY record_id = max(record_id) OVER (PARTITION BY client_id, received_at)),
changes AS (
    SELECT * FROM states
    QUALIFY [status, tier] IS DISTINCT FROM
        lag([status, tier]) OVER (PARTITION BY client_id ORDER BY received_at))
SELECT client_id, (row_number() OVER in_order)::INT AS version_no, status, tier,
    received_at AS valid_from, lead(received_at) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY client_id ORDER BY received_at)"""

UPSERT_INVOICE_FACT = f"""
WITH loaded AS (
    SELECT *, CASE WHEN received_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 1
        WHEN {BEFORE_CLOSE} THEN 2 ELSE 3 END AS own_load
    FROM invoice_records),
states AS (
    SELECT load_no::INT AS load_no, invoice_id, {first_non_null_aggs(INVOICE_FIELDS)}
    FROM loaded JOIN range(1, 4) AS loads(load_no) ON own_load <= load_no GROUP BY 1, 2),
changes AS (
    SELECT * FROM states
    QUALIFY row({INVOICE_FIELDS}) IS DISTINCT FROM
        lag(row({INVOICE_FIELDS})) OVER (PARTITION BY invoice_id ORDER BY load_no))
SELECT invoice_id, {INVOICE_FIELDS},
    min(load_no) OVER (PARTITION BY invoice_id) AS inserted_load, load_no AS changed_load
FROM changes QUALIFY load_no = max(load_no) OVER (PARTITION BY invoice_id)"""

UPSERT_CLIENT_DIMENSION = f"""WITH {LEDGER_CTES}, {CLIENT_VERSIONS},
updated AS (
    SELECT client_id, {first_non_null_aggs(CLIENT_FIELDS, "row_id NULLS FIRST")}
    FROM (
        SELECT NULL AS row_id, * FROM clients
        UNION ALL SELECT row_id, client_id, {name("client_name")}, status, start_date, tier
        FROM versions WHERE version_no = 2
            AND {matches("client_id", CLIENT_ID_PATTERN)} AND {matches("client_name", CLIENT_NAME_PATTERN)})
    GROUP BY client_id)
SELECT u.*, CASE WHEN c.client_id IS NULL THEN 'inserted'
    WHEN u IS DISTINCT FROM c THEN 'filled' ELSE 'unchanged' END AS outcome
FROM updated u LEFT JOIN clients c ON u.client_id = c.client_id"""

PUBLISH_MODEL_BY_MONTH = f"""WITH {LEDGER_CTES}, {ledger("closed_", BEFORE_CLOSE)},
compared AS (
    SELECT * EXCLUDE (side), count(*) FILTER (side = 'before') AS was,
        count(*) FILTER (side = 'after') AS stays
    FROM (SELECT *, 'before' AS side FROM closed_model UNION ALL SELECT *, 'after' FROM model)
    GROUP BY ALL)
SELECT coalesce({YEAR_MONTH}, 'undated') AS year_month, sum(was)::BIGINT AS n_before,
    sum(stays)::BIGINT AS n_after, {total("CASE WHEN stays = 1 THEN total END")} AS total,
    bool_or(was <> stays) AS rewritten
FROM compared GROUP BY 1"""

WITHDRAW_DELIVERIES = f"""WITH {LEDGER_CTES},
faulty AS (
    SELECT source_file FROM invoice_records
    WHERE {utc_day("received_at")} BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'),
{ledger("standing_", "source_file NOT IN (FROM faulty)")}
SELECT was.invoice_id, kept.* EXCLUDE (invoice_id, stands),
    CASE WHEN stands IS NULL THEN 'removed'
        WHEN {" OR ".join(f"was.{column} IS DISTINCT FROM kept.{column}" for column in INVOICE_FIELDS.split(", "))}
        THEN 'changed' ELSE 'unchanged' END AS outcome
FROM invoices was LEFT JOIN (SELECT *, true AS stands FROM standing_invoices) kept
    ON was.invoice_id IS NOT DISTINCT FROM kept.invoice_id"""
