"""DuckDB SQL reference implementations of the landing queries.

A recursive CTE infers column roles one column at a time.
"""

from ledgerflow.queries.inputs_sql import (
    CLIENT_FIELDS,
    CLIENT_ID_PATTERN,
    CLIENT_NAME_PATTERN,
    INVOICE_FIELDS,
    INVOICE_ID_PATTERN,
    SHIPMENT_TYPE_PATTERN,
    amount,
    dates_cte,
    first_non_null_aggs,
    matches,
    name,
    status,
    total,
    utc_day,
)
from ledgerflow.queries.reports_sql import REPORT_CTES

_STANDARD_COLUMNS_EXPR = f"""CASE feed WHEN 'clients' THEN 'client_id, {CLIENT_FIELDS}'
    ELSE 'invoice_id, {INVOICE_FIELDS}' END"""

_RAW_RECORDS_CTE = "records AS (FROM landing_lines)"
_MULTILINE_RECORDS_CTES = """
rejoined AS (
    SELECT file_path, min(line_no) AS line_no, string_agg(line, chr(10) ORDER BY line_no) AS line,
        count(*) = 1 AS is_single
    FROM (
        SELECT *, count(*) FILTER (quotes_before % 2 = 0) OVER (PARTITION BY file_path ORDER BY line_no) AS n
        FROM (
            SELECT *, sum(quotes) OVER (PARTITION BY file_path ORDER BY line_no) - quotes AS quotes_before
            FROM (SELECT *, len(string_split(line, '"')) - 1 AS quotes FROM landing_lines)))
    GROUP BY file_path, n),
damaged AS (
    SELECT file_path FROM rejoined
    WHERE NOT is_single AND NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*')),
records AS (
    SELECT file_path, line_no, line FROM rejoined ANTI JOIN damaged USING (file_path)
    UNION ALL SELECT file_path, line_no, line FROM landing_lines SEMI JOIN damaged USING (file_path))"""

_LOADING_CTES = r"""
filled AS (SELECT * FROM records WHERE regexp_matches(line, '[^ \t]')),
routed AS (
    SELECT file_path,
        CASE WHEN contains(file_path, '/') OR NOT contains(file_path, '.csv') THEN NULL
            WHEN contains(file_path, 'clients_') THEN 'clients'
            WHEN contains(file_path, 'invoices_') THEN 'invoices' END AS feed,
        count(line) AS n_lines,
        CASE WHEN feed IS NULL THEN 'ignored'
            WHEN n_lines = 0 OR bool_or(len(string_split(line, '"')) % 2 = 0) THEN 'unreadable'
            ELSE 'read' END AS file_state
    FROM listed LEFT JOIN filled USING (file_path) GROUP BY file_path),
split AS MATERIALIZED (
    SELECT file_path, feed, line_no, line,
        line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
        [CASE WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"')
            ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM filled JOIN routed USING (file_path) WHERE file_state = 'read'),
files AS MATERIALIZED (SELECT file_path, feed, fields AS headers FROM split WHERE is_header),
data_lines AS (
    SELECT *, len(fields) - len(headers) AS excess
    FROM split JOIN files USING (file_path, feed) WHERE NOT is_header),
cells AS MATERIALIZED (
    SELECT file_path, line_no, n::INT AS column_no, feed, headers[n] AS header,
        CASE WHEN fields[n] NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A',
            'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN',
            '-1.#QNAN') THEN fields[n] END AS cell
    FROM (SELECT *, generate_subscripts(headers, 1) AS n FROM data_lines WHERE excess <= 0))"""

_INFERENCE_CTES = f"""
{dates_cte("SELECT cell FROM cells")},
tested AS MATERIALIZED (
    SELECT cells.*, form_no, day, CASE
        WHEN day IS NOT NULL THEN 'start_date'
        WHEN {matches("cell", CLIENT_ID_PATTERN)} THEN 'client_id'
        WHEN {matches("cell", CLIENT_NAME_PATTERN)} THEN 'client_name'
        WHEN {matches("cell", "USD")} THEN 'currency'
        WHEN feed = 'clients' AND {matches("cell", "[Uu][Ss][Dd]")} THEN 'currency'
        WHEN feed = 'clients' AND {status("cell")} IS NOT NULL THEN 'status'
        WHEN feed = 'invoices' AND {matches("cell", INVOICE_ID_PATTERN)} THEN 'invoice_id'
        WHEN feed = 'invoices' AND {matches("cell", SHIPMENT_TYPE_PATTERN)} THEN 'shipment_type'
        END AS passed
    FROM cells LEFT JOIN dates ON cell = raw),
walk(file_path, column_no, names, kept, fired, n_tested) AS (
    SELECT file_path, 0, headers, coalesce(kept, []), NULL::VARCHAR, 0::BIGINT
    FROM files LEFT JOIN (
        SELECT file_path, list({{'line_no': line_no, 'passes': passes}}) AS kept
        FROM (SELECT file_path, line_no, list(passed ORDER BY column_no) AS passes
            FROM tested GROUP BY ALL)
        GROUP BY file_path) USING (file_path)
    UNION ALL
    SELECT file_path, n, names[:n - 1] || [coalesce(met, names[n])] || names[n + 1:],
        CASE WHEN met IN ('invoice_id', 'client_id', 'client_name')
            THEN [line FOR line IN kept IF line.passes[n] = met] ELSE kept END,
        met, len(kept)
    FROM (
        SELECT *, ([tally.key FOR tally IN tallies
            IF tally.value * 10 > len(kept) * CASE WHEN tally.key = 'start_date' THEN 4 ELSE 8 END
                AND NOT (tally.key LIKE '%_id' AND list_contains(names, tally.key))])[1] AS met
        FROM (
            SELECT file_path, names, kept, column_no + 1 AS n,
                map_entries(list_histogram([line.passes[column_no + 1] FOR line IN kept])) AS tallies
            FROM walk WHERE column_no < len(names)))),
roles AS MATERIALIZED (
    SELECT file_path, column_no, headers[column_no] AS header, fired, n_tested,
        n_tested - len(kept) AS n_dropped,
        CASE WHEN list_contains(string_split({_STANDARD_COLUMNS_EXPR}, ', '), names[column_no])
            AND row_number() OVER (PARTITION BY file_path, names[column_no]
                ORDER BY names[column_no] <> headers[column_no], column_no) = 1
            THEN names[column_no] END AS column_role
    FROM walk JOIN files USING (file_path) WHERE column_no > 0),
screened_out AS MATERIALIZED (
    SELECT file_path, line_no, arg_min(fired, column_no) AS reason, min(column_no) AS column_no
    FROM tested JOIN roles USING (file_path, column_no)
    WHERE fired IN ('invoice_id', 'client_id', 'client_name') AND passed IS DISTINCT FROM fired
    GROUP BY ALL)"""


def _pivot_role(role: str, expr: str = "cell") -> str:
    return f"max(CASE WHEN column_role = '{role}' THEN {expr} END) AS {role}"


def _pivot_cleaned_role(role: str, expr: str) -> str:
    return _pivot_role(role, f"CASE WHEN fired IS NULL THEN cell ELSE {expr} END")


_TABLE_CTES = f"""
kept_cells AS (
    SELECT * FROM tested JOIN roles USING (file_path, column_no, header)
    ANTI JOIN screened_out USING (file_path, line_no)),
client_rows AS (
    SELECT file_path, line_no, {_pivot_role("client_id")}, {_pivot_cleaned_role("client_name", name("cell"))},
        {_pivot_cleaned_role("status", status("cell"))}, {_pivot_role("start_date", "day")}, {_pivot_role("tier")}
    FROM kept_cells WHERE feed = 'clients' GROUP BY file_path, line_no),
invoice_rows AS (
    SELECT file_path, line_no, {_pivot_role("invoice_id")}, {_pivot_role("client_id")},
        {_pivot_role("start_date", "day")}, {_pivot_role("subtotal", amount("cell"))},
        {_pivot_role("tax", amount("cell"))}, {_pivot_role("total", amount("cell"))},
        {_pivot_cleaned_role("shipment_type", "CASE WHEN passed = fired THEN cell END")}
    FROM kept_cells WHERE feed = 'invoices' GROUP BY file_path, line_no),
clients AS (
    SELECT client_id, {first_non_null_aggs(CLIENT_FIELDS, "file_path, line_no")}
    FROM client_rows WHERE client_id IS NOT NULL GROUP BY client_id),
invoices AS (
    SELECT invoice_id, {first_non_null_aggs(INVOICE_FIELDS, "file_path, line_no")}
    FROM invoice_rows GROUP BY invoice_id),
model AS (
    SELECT client_id, client_name, invoice_id, invoices.start_date, total, shipment_type
    FROM invoices LEFT JOIN clients USING (client_id)),
named AS (SELECT * FROM model WHERE client_name IS NOT NULL)"""


def _with_landing(
    condition: str = "true", records: str = _MULTILINE_RECORDS_CTES
) -> str:
    file_list_cte = f"listed AS (SELECT * FROM landing_files WHERE {condition})"
    return f"WITH RECURSIVE {file_list_cte}, {records}, {_LOADING_CTES}, {_INFERENCE_CTES}, {_TABLE_CTES}, {REPORT_CTES}"


WITH_LANDING = _with_landing()

ROUTE_FILES = f"{_with_landing(records=_RAW_RECORDS_CTE)} SELECT * FROM routed"
LOAD_FEEDS = f"{WITH_LANDING} SELECT * FROM cells"
INFER_COLUMN_ROLES = f"{WITH_LANDING} SELECT * FROM roles"
STANDARDIZE_CLIENTS = f"{WITH_LANDING} SELECT * FROM client_rows"
STANDARDIZE_INVOICES = f"{WITH_LANDING} SELECT * FROM invoice_rows"
CLIENT_DIMENSION = f"{WITH_LANDING} SELECT * FROM clients"
INVOICE_FACT = f"{WITH_LANDING} SELECT * FROM invoices"
LANDING_MODEL = f"{WITH_LANDING} SELECT * FROM model"

INGEST_SUMMARY = f"""{_with_landing(records=_RAW_RECORDS_CTE)}
SELECT feed, count(DISTINCT file_path) FILTER (file_state = 'read') AS n_files,
    count(*) FILTER (file_state = 'unreadable') AS n_unreadable,
    count(*) FILTER (excess <= 0) AS n_rows, count(*) FILTER (excess < 0) AS n_short,
    count(*) FILTER (excess > 0) AS n_too_long
FROM (SELECT unnest(['clients', 'invoices']) AS feed)
LEFT JOIN routed USING (feed) LEFT JOIN data_lines USING (feed, file_path) GROUP BY feed"""

PROFILE_COLUMNS = f"""{WITH_LANDING}
SELECT file_path, column_no, rule_name, count(*) AS n_rows,
    count(*) FILTER (passed = rule_name) AS n_matches, n_matches / n_rows AS share
FROM (
    SELECT *, unnest(['client_id', 'client_name', 'start_date', 'currency'] || CASE feed
        WHEN 'clients' THEN ['status'] ELSE ['invoice_id', 'shipment_type'] END) AS rule_name
    FROM tested)
GROUP BY 1, 2, 3"""

QUARANTINE_REJECTED_LINES = f"""{WITH_LANDING}
SELECT file_path, line_no, feed, coalesce(s.reason, 'too_many_fields') AS reason, column_no, line
FROM data_lines LEFT JOIN screened_out s USING (file_path, line_no)
WHERE excess > 0 OR s.reason IS NOT NULL"""

LAYOUT_DRIFT = f"""{WITH_LANDING}
SELECT feed, array_to_string(headers, '|') AS layout, count(*) AS n_files,
    sum(n_loaded)::BIGINT AS n_rows, {utc_day("min(arrived_at)")} AS first_seen,
    {utc_day("max(arrived_at)")} AS last_seen, count(DISTINCT mapping) AS n_mappings,
    count(*) FILTER (NOT list_contains(mapping, 'client_id')) AS n_without_client
FROM files JOIN listed USING (file_path) JOIN (
    SELECT file_path, list(coalesce(column_role, '') ORDER BY column_no) AS mapping,
        max(n_tested) AS n_loaded
    FROM roles GROUP BY file_path) USING (file_path)
GROUP BY 1, 2"""

FILE_SCORECARD = f"""{WITH_LANDING}
SELECT file_path, feed, file_state, n_kept, n_too_long, n_screened_out,
    CASE WHEN file_state = 'read' THEN coalesce(array_to_string([
        wanted FOR wanted IN string_split({_STANDARD_COLUMNS_EXPR}, ', ') IF NOT list_contains(found, wanted)
    ], ', '), '') END AS missing_columns
FROM (
    SELECT file_path, feed, file_state, count(*) FILTER (excess <= 0 AND reason IS NULL) AS n_kept,
        count(*) FILTER (excess > 0) AS n_too_long, count(reason) AS n_screened_out
    FROM routed LEFT JOIN data_lines USING (file_path, feed)
    LEFT JOIN screened_out USING (file_path, line_no) WHERE feed IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT file_path, list(column_role) AS found FROM roles GROUP BY 1) USING (file_path)"""

DATE_FORMAT_CENSUS = f"""{WITH_LANDING}
SELECT file_path, coalesce(t.form_no, -1) AS form_no, count(*) AS n_values,
    count(*) FILTER (t.form_no IN (1, 2, 8) AND day(day) <= 12 AND day(day) <> month(day))
        AS n_ambiguous,
    min(day) AS first_date, max(day) AS last_date
FROM tested t JOIN roles USING (file_path, column_no)
WHERE column_role = 'start_date' AND cell IS NOT NULL GROUP BY 1, 2"""

INFER_AMOUNT_COLUMNS = f"""{WITH_LANDING},
amounts AS MATERIALIZED (
    FROM (SELECT file_path, line_no, column_no, ({amount("cell")})::DECIMAL(30, 2) AS value FROM cells)
    WHERE value IS NOT NULL),
best AS (
    SELECT file_path, [a.column_no, b.column_no, c.column_no] AS triple, count(*) AS n
    FROM amounts a JOIN amounts b USING (file_path, line_no) JOIN amounts c USING (file_path, line_no)
    WHERE a.value + b.value = c.value AND abs(b.value) < abs(a.value)
        AND c.column_no NOT IN (a.column_no, b.column_no)
    GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY n DESC, triple) = 1),
chosen AS (
    SELECT file_path, n_tested AS n_rows, coalesce(n, 0) AS n_fitting,
        CASE WHEN n * 5 > n_tested * 4 THEN triple END AS believed
    FROM files JOIN roles USING (file_path) LEFT JOIN best USING (file_path)
    WHERE feed = 'invoices' AND column_no = 1),
unloaded AS (FROM amounts SEMI JOIN (FROM invoice_rows WHERE total IS NULL) USING (file_path, line_no))
SELECT chosen.file_path, n_rows, n_fitting, believed[1] AS subtotal_no, believed[2] AS tax_no,
    believed[3] AS total_no, {total("value")} AS missed_total
FROM chosen LEFT JOIN unloaded ON chosen.file_path = unloaded.file_path AND column_no = believed[3]
GROUP BY ALL"""

_OUTPUTS = (
    ("Outputs/Clients_Merged_Cleaned", "clients", "0"),
    ("Outputs/Invoices_Merged_Cleaned", "invoices", "total"),
    ("Outputs/Clients_Invoices_Model", "model", "total"),
    ("Analysis/Top5_Invoice_Outstanding", "top_plain", "total"),
    ("Analysis/Month_Per_Month_Invoice_Growth", "monthly", "total"),
    ("Analysis/Top5_Invoice_Discounts", "top_discounted", "total"),
    ("Analysis/Total_Cost_Savings", "saved", "savings"),
    ("Analysis/Savings_Over_50percent", "over_percent", "savings"),
    ("Analysis/Savings_Over_500k", "over_amount", "savings"),
)
_CONTROL_TOTALS = " UNION ALL ".join(
    f"""SELECT '{output}' AS output_name, count(*) AS n_rows,
        count(DISTINCT client_id) AS n_clients, {total(column, 3)} AS amount FROM {table}"""
    for output, table, column in _OUTPUTS
)

BILLING_RUN = f"{WITH_LANDING} {_CONTROL_TOTALS}"

BILLING_RERUN = f"""
SELECT 1 AS run_no, *
FROM ({_with_landing("arrived_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'")} {_CONTROL_TOTALS})
UNION ALL SELECT 2, * FROM ({BILLING_RUN})"""
