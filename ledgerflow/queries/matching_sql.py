"""Brute-force DuckDB SQL implementations of the name matching queries."""

from ledgerflow.queries.inputs_sql import LEDGER_CTES, name_key, strip, total

_NAME_KEY_CTES = f"{LEDGER_CTES}, keyed AS (SELECT client_id, {name_key('client_name')} AS letters FROM clients)"

RESOLVE_INVOICES_BY_NAME = f"""WITH {_NAME_KEY_CTES}
SELECT row_id, count(k.client_id) AS n_candidates,
    CASE WHEN n_candidates = 1 THEN min(k.client_id) END AS client_id
FROM (SELECT * FROM invoice_export ANTI JOIN clients ON client_id = {strip("account")})
LEFT JOIN keyed k ON letters = {name_key("bill_to")}
GROUP BY row_id"""

SUGGEST_CLIENT_MATCHES = f"""WITH {_NAME_KEY_CTES},
billed AS (
    SELECT {name_key("bill_to")} AS name_key, count(*) AS n_rows
    FROM invoice_export WHERE account IS NULL GROUP BY 1)
SELECT name_key, client_id, levenshtein(name_key, letters)::INT AS distance, n_rows
FROM billed JOIN keyed ON levenshtein(name_key, letters) <= 2"""

DUPLICATE_CLIENT_GROUPS = f"""WITH RECURSIVE {_NAME_KEY_CTES},
links AS MATERIALIZED (
    SELECT a.client_id AS one, b.client_id AS other
    FROM keyed a JOIN keyed b ON levenshtein(a.letters, b.letters) <= 1),
reached(client_id, member) AS (
    SELECT client_id, client_id FROM clients
    UNION SELECT client_id, other FROM reached JOIN links ON one = member)
SELECT r.client_id, min(member) AS group_id, count(DISTINCT member) AS group_size,
    {total()} AS group_total
FROM reached r LEFT JOIN invoices i ON i.client_id = member GROUP BY r.client_id"""
