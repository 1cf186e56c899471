"""DuckDB SQL implementations of the revenue and pricing reports."""

from ledgerflow.queries.inputs_sql import (
    BEFORE_CLOSE,
    DISCOUNT_RATE,
    IN_PERIOD,
    LEDGER_CTES,
    OFFER_RATE,
    WIDE_TOTAL,
    YEAR_MONTH,
    ledger,
    total,
    utc_day,
)

# Shared CTEs for the six reports of a billing run. Requires an invoice table called `named`.
REPORT_CTES = f"""
spend AS (
    SELECT client_id, client_name, {total()} AS plain,
        {total(f"{WIDE_TOTAL} * {DISCOUNT_RATE}", 3)} AS discounted,
        {total(f"{WIDE_TOTAL} * {OFFER_RATE}", 3)} AS offered
    FROM named GROUP BY ALL),
top_plain AS (
    SELECT client_id, client_name, plain AS total FROM spend ORDER BY 3 DESC, 1 LIMIT 5),
top_discounted AS (
    SELECT client_id, client_name, discounted AS total FROM spend ORDER BY 3 DESC, 1 LIMIT 5),
saved AS (
    SELECT client_id, client_name, plain AS old_total, offered AS discounted_total,
        (plain - offered)::DECIMAL(38, 3) AS savings,
        savings::DOUBLE / nullif(plain, 0)::DOUBLE * 100 AS percent_savings
    FROM spend),
over_percent AS (SELECT * FROM saved WHERE sign(savings * 2 - old_total) * sign(old_total) = 1),
over_amount AS (SELECT * FROM saved WHERE savings > 500000),
monthly AS (
    SELECT client_id, client_name, {YEAR_MONTH} AS year_month, {total()} AS total
    FROM named WHERE {IN_PERIOD} GROUP BY ALL)"""

_WITH_REPORTS = f"""WITH {LEDGER_CTES}, {REPORT_CTES},
months AS (
    SELECT strftime(DATE '2024-01-01' + to_months(n::INT), '%Y-%m') AS year_month,
        strftime(DATE '2023-12-01' + to_months(n::INT), '%Y-%m') AS month_before
    FROM range(24) AS numbers(n))"""

REVENUE_RANKING = f"""{_WITH_REPORTS}
SELECT client_id, client_name, plain AS total,
    row_number() OVER (ORDER BY plain DESC, client_id) AS rank_no
FROM spend"""

DISCOUNTED_RANKING = f"""{_WITH_REPORTS}
SELECT client_id, client_name, discounted AS total,
    row_number() OVER (ORDER BY discounted DESC, client_id) AS rank_no,
    row_number() OVER (ORDER BY plain DESC, client_id) AS plain_rank_no
FROM spend"""

TOP_CLIENTS = f"{_WITH_REPORTS} SELECT * FROM top_plain"
TOP_DISCOUNTED_CLIENTS = f"{_WITH_REPORTS} SELECT * FROM top_discounted"
REROUTING_SAVINGS = f"{_WITH_REPORTS} SELECT * FROM saved"
SAVINGS_OVER_PERCENT = f"{_WITH_REPORTS} SELECT * FROM over_percent"
SAVINGS_OVER_AMOUNT = f"{_WITH_REPORTS} SELECT * FROM over_amount"

REVENUE_CONCENTRATION = f"""{_WITH_REPORTS}
SELECT client_id, plain AS total, plain::DOUBLE / whole::DOUBLE AS share,
    so_far::DOUBLE / whole::DOUBLE AS cumulative_share,
    CASE WHEN (so_far - plain) * 100 < whole * 80 THEN 'A'
        WHEN (so_far - plain) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, sum(plain) OVER () AS whole,
        sum(plain) OVER (ORDER BY plain DESC, client_id) AS so_far
    FROM spend WHERE plain > 0)"""

MONTHLY_TOP_CLIENTS = f"""{_WITH_REPORTS},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY total DESC, client_id) AS rank_no
    FROM monthly JOIN months USING (year_month))
SELECT r.year_month, r.rank_no, r.client_id, r.client_name, r.total, p.rank_no AS previous_rank_no
FROM ranked r LEFT JOIN ranked p ON p.client_id = r.client_id AND p.year_month = r.month_before
WHERE r.rank_no <= 5"""

MONTHLY_GROWTH = f"""{_WITH_REPORTS}
SELECT client_id, client_name, year_month, total,
    (CASE WHEN is_opening THEN 0 ELSE total - previous END)::DECIMAL(38, 2) AS mom_delta,
    CASE WHEN is_opening THEN 0
        ELSE (total::DOUBLE / nullif(previous, 0)::DOUBLE - 1) * 100 END AS mom_growth_pct
FROM (
    SELECT *, lag(total) OVER (PARTITION BY client_id ORDER BY year_month) AS previous,
        row_number() OVER (ORDER BY client_id, year_month) = 1 AS is_opening
    FROM monthly)"""

CALENDAR_GROWTH = f"""{_WITH_REPORTS},
series AS (
    SELECT client_id, year_month, coalesce(total, 0) AS total
    FROM (SELECT DISTINCT client_id, months.year_month FROM monthly, months)
    LEFT JOIN monthly USING (client_id, year_month))
SELECT client_id, year_month, total, total - lag(total) OVER in_order AS mom_delta,
    (total::DOUBLE / nullif(lag(total, 12) OVER in_order, 0)::DOUBLE - 1) * 100 AS yoy_growth_pct,
    sum(total) OVER (in_order ROWS 2 PRECEDING) AS trailing_total
FROM series WINDOW in_order AS (PARTITION BY client_id ORDER BY year_month)"""

REVENUE_BRIDGE = f"""{_WITH_REPORTS},
pairs AS (
    SELECT year_month, amount, earlier
    FROM (SELECT client_id, year_month, total AS amount FROM monthly)
    FULL JOIN (
        SELECT client_id, months.year_month, total AS earlier
        FROM monthly JOIN months ON monthly.year_month = month_before)
    USING (client_id, year_month))
SELECT year_month, {total("earlier")} AS opening,
    {total("CASE WHEN earlier IS NULL THEN amount END")} AS gained,
    {total("CASE WHEN amount IS NULL THEN -earlier END")} AS lost,
    {total("CASE WHEN amount > earlier THEN amount - earlier END")} AS expansion,
    {total("CASE WHEN amount < earlier THEN amount - earlier END")} AS contraction,
    {total("amount")} AS closing
FROM months LEFT JOIN pairs USING (year_month) WHERE year_month > '2024-01' GROUP BY year_month"""

SIGNUP_COHORTS = f"""{_WITH_REPORTS}
SELECT year(c.start_date)::INT AS cohort_year, year_month,
    count(DISTINCT c.client_id) AS cohort_size, count(DISTINCT i.client_id) AS n_billed,
    {total("i.total")} AS total, n_billed / cohort_size AS billed_share
FROM (SELECT * FROM clients, months WHERE start_date IS NOT NULL) c
LEFT JOIN invoices i ON i.client_id = c.client_id AND strftime(i.start_date, '%Y-%m') = year_month
GROUP BY 1, 2"""

RESTATE_MONTHLY_REVENUE = f"""{_WITH_REPORTS}, {ledger("closed_", BEFORE_CLOSE)}
SELECT client_id, year_month, old_total, total AS new_total,
    coalesce(total, 0) - coalesce(old_total, 0) AS delta,
    CASE WHEN old_total IS NULL THEN 'added' WHEN total IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind
FROM monthly FULL JOIN (
    SELECT client_id, {YEAR_MONTH} AS year_month, {total()} AS old_total
    FROM closed_named WHERE {IN_PERIOD} GROUP BY ALL) USING (client_id, year_month)
WHERE old_total IS DISTINCT FROM total"""

REVENUE_BY_TIER_AS_OF = f"""{_WITH_REPORTS}
SELECT year_month, tier, count(*) AS n_invoices, {total()} AS total
FROM (
    SELECT {YEAR_MONTH} AS year_month, total, (
        SELECT tier FROM client_records r
        WHERE r.client_id = i.client_id AND tier IS NOT NULL
            AND {utc_day("received_at")} <= i.start_date
        ORDER BY received_at DESC, record_id DESC LIMIT 1) AS tier
    FROM invoices i WHERE {IN_PERIOD})
GROUP BY ALL"""

SAVINGS_BREAKDOWN = f"""{_WITH_REPORTS},
parts AS (
    SELECT client_id,
        {total("CASE WHEN shipment_type = 'GROUND' THEN total END")} * 0.2 AS ground_savings,
        {total("CASE WHEN shipment_type = 'FREIGHT' THEN total END")} * 0.3 AS freight_savings,
        {total("CASE WHEN shipment_type = '2DAY' THEN total END")} * 0.5 AS two_day_savings,
        {total("CASE WHEN shipment_type = 'EXPRESS' THEN total END")} * 0.2 AS reroute_savings
    FROM named GROUP BY client_id)
SELECT *, ground_savings + freight_savings + two_day_savings + reroute_savings AS savings,
    reroute_savings::DOUBLE / nullif(savings, 0)::DOUBLE AS reroute_share
FROM parts"""

REPRICE_INVOICES = f"""{_WITH_REPORTS}
SELECT * EXCLUDE (subtotal, tax),
    CASE shipment_type WHEN 'EXPRESS' THEN 'GROUND' ELSE shipment_type END AS routed_type,
    ({WIDE_TOTAL} * {OFFER_RATE})::DECIMAL(38, 3) AS discounted_total
FROM invoices"""

COMPARE_SCENARIOS = f"""{_WITH_REPORTS}
SELECT client_id, client_name, discounted AS old_total, offered AS discounted_total,
    discounted - offered AS savings,
    savings::DOUBLE / nullif(discounted, 0)::DOUBLE * 100 AS percent_savings
FROM spend"""

PRICE_SCENARIOS = f"""{_WITH_REPORTS}
SELECT i.scenario, client_id, {total()} AS old_total,
    {total(f"{WIDE_TOTAL} * coalesce(price.rate, 1.00)", 4)} AS new_total,
    (old_total - new_total)::DECIMAL(38, 4) AS savings
FROM (SELECT * FROM named, (SELECT DISTINCT scenario FROM rate_scenarios)) i
LEFT JOIN rate_scenarios route
    ON route.scenario = i.scenario AND route.shipment_type = i.shipment_type
LEFT JOIN rate_scenarios price ON price.scenario = i.scenario
    AND price.shipment_type = coalesce(route.reroute_to, i.shipment_type)
GROUP BY 1, 2"""

SHIPMENT_MIX = f"""{_WITH_REPORTS},
mix AS (
    SELECT *, CASE greatest(n_two_day, n_express, n_freight, n_ground)
        WHEN 0 THEN NULL WHEN n_two_day THEN '2DAY' WHEN n_express THEN 'EXPRESS'
        WHEN n_freight THEN 'FREIGHT' ELSE 'GROUND' END AS main_type
    FROM (
        SELECT client_id, year(start_date)::INT AS invoice_year,
            count(*) FILTER (shipment_type = '2DAY') AS n_two_day,
            count(*) FILTER (shipment_type = 'EXPRESS') AS n_express,
            count(*) FILTER (shipment_type = 'FREIGHT') AS n_freight,
            count(*) FILTER (shipment_type = 'GROUND') AS n_ground,
            count(*) - n_two_day - n_express - n_freight - n_ground AS n_other
        FROM invoices WHERE client_id IS NOT NULL AND start_date IS NOT NULL GROUP BY 1, 2))
SELECT m.*, p.main_type AS previous_main_type
FROM mix m LEFT JOIN mix p ON p.client_id = m.client_id AND p.invoice_year = m.invoice_year - 1"""

REVENUE_CUBE = f"""{_WITH_REPORTS}
SELECT grouping(tier, status, shipment_type)::INT AS level_no, tier, status, shipment_type,
    count(*) AS n_invoices, count(DISTINCT client_id) AS n_clients, {total()} AS total
FROM invoices LEFT JOIN clients USING (client_id)
GROUP BY CUBE (tier, status, shipment_type) HAVING count(*) > 0"""

CLIENT_STATEMENTS = f"""{_WITH_REPORTS}
SELECT invoice_id, client_id, row_number() OVER in_order AS entry_no, start_date, total,
    coalesce(sum(total) OVER in_order, 0) AS balance,
    coalesce(sum(total) OVER (
        PARTITION BY client_id ORDER BY start_date RANGE INTERVAL 89 DAYS PRECEDING), 0)
        AS total_90_days
FROM invoices WHERE invoice_id IS NOT NULL AND client_id IS NOT NULL AND start_date IS NOT NULL
WINDOW in_order AS (PARTITION BY client_id ORDER BY start_date, invoice_id)"""
