"""DuckDB SQL for the expected output of each streaming job after a full backfill."""

from ledgerflow.queries.inputs_sql import (
    CLIENT_ID_PATTERN,
    DISCOUNT_RATE,
    INVOICE_FIELDS,
    INVOICE_ID_PATTERN,
    LEDGER_CTES,
    OFFER_RATE,
    WIDE_TOTAL,
    YEAR_MONTH,
    first_non_null_aggs,
    matches,
    total,
    utc_day,
)
from ledgerflow.queries.landing_sql import WITH_LANDING

STREAM_LANDING_INVOICES = f"""{WITH_LANDING}
SELECT invoice_id, {first_non_null_aggs(INVOICE_FIELDS, "file_path, line_no")},
    count(DISTINCT file_path) AS n_files
FROM invoice_rows GROUP BY invoice_id"""

STREAM_DISTINCT_RECORDS = (
    f"SELECT DISTINCT invoice_id, {INVOICE_FIELDS} FROM invoice_records"
)

STREAM_BILLING_MODEL = f"""WITH {LEDGER_CTES}
SELECT m.*,
    (SELECT min(received_at) FROM client_records WHERE client_id = m.client_id) > (
        SELECT min(received_at) FROM invoice_records
        WHERE invoice_id IS NOT DISTINCT FROM m.invoice_id) AS waited
FROM model m"""

STREAM_MONTHLY_REVENUE = f"""WITH {LEDGER_CTES}
SELECT {YEAR_MONTH} AS year_month, shipment_type, count(*) AS n_invoices, {total()} AS total,
    {total(f"{WIDE_TOTAL} * {DISCOUNT_RATE}", 3)} AS discounted_total
FROM invoices GROUP BY 1, 2"""

STREAM_SAVINGS_ALERTS = f"""
WITH counted AS (
    SELECT client_id, {utc_day("received_at")} AS day, {WIDE_TOTAL} * (1 - {OFFER_RATE}) AS saved
    FROM invoice_records
    WHERE invoice_id IS NOT NULL AND client_id IS NOT NULL AND total IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY received_at, record_id) = 1),
day_ends AS (
    SELECT client_id, day AS alert_date, sum(saved) OVER so_far AS savings,
        count(*) OVER so_far AS n_invoices
    FROM counted WINDOW so_far AS (PARTITION BY client_id ORDER BY day))
SELECT * FROM day_ends WHERE savings > 500000
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY alert_date) = 1"""

STREAM_FEED_HEALTH = f"""
SELECT {utc_day("received_at")} - days_back::INT AS window_start, count(*) AS n_records,
    count(*) FILTER (NOT {matches("invoice_id", INVOICE_ID_PATTERN)}) AS n_bad_invoice_id,
    count(*) FILTER (NOT {matches("client_id", CLIENT_ID_PATTERN)}) AS n_bad_client_id,
    count(*) FILTER (total IS NULL) AS n_no_total,
    count(*) FILTER ({utc_day("received_at")} - start_date > 30) AS n_late
FROM (SELECT *, unnest(range(7)) AS days_back FROM invoice_records) GROUP BY 1"""

STREAM_BILLING_SPELLS = """
WITH days AS (
    SELECT *, start_date - lag(start_date) OVER (PARTITION BY client_id ORDER BY start_date) AS gap
    FROM (SELECT DISTINCT client_id, start_date FROM invoice_records)
    WHERE client_id IS NOT NULL AND start_date IS NOT NULL)
SELECT client_id, first_date, max(start_date) AS last_date, count(*) AS n_days
FROM (
    SELECT *, max(start_date) FILTER (gap IS NULL OR gap > 30)
        OVER (PARTITION BY client_id ORDER BY start_date) AS first_date
    FROM days)
GROUP BY client_id, first_date"""
