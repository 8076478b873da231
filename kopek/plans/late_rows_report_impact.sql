-- Accounts whose balance as of 2023-12-31 changed after the report ran at 2024-01-01 00:00 UTC.
-- DuckDB check over the tables as views named after them.
WITH ranked AS (
    SELECT account_id, on_date, balance_out_rub, loaded_at,
           row_number() OVER (PARTITION BY account_id
                              ORDER BY on_date DESC, balance_out_rub DESC NULLS LAST) AS rn
    FROM balance_history
    WHERE on_date IS NOT NULL AND on_date <= DATE '2023-12-31'
),
sent_ranked AS (
    SELECT account_id, on_date, balance_out_rub,
           row_number() OVER (PARTITION BY account_id
                              ORDER BY on_date DESC, balance_out_rub DESC NULLS LAST) AS rn
    FROM balance_history
    WHERE on_date IS NOT NULL AND on_date <= DATE '2023-12-31'
      AND loaded_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
),
cur AS (
    SELECT account_id AS id, on_date AS current_on_date,
           TRY_CAST(round(balance_out_rub, 2) AS DECIMAL(25,2)) AS current_balance
    FROM ranked WHERE rn = 1
),
sent AS (
    SELECT account_id AS id, on_date AS sent_on_date,
           TRY_CAST(round(balance_out_rub, 2) AS DECIMAL(25,2)) AS sent_balance
    FROM sent_ranked WHERE rn = 1
)
SELECT coalesce(c.id, s.id) AS id, s.sent_on_date, s.sent_balance, c.current_on_date, c.current_balance,
       CAST(c.current_balance - s.sent_balance AS DECIMAL(26,2)) AS change
FROM cur c FULL OUTER JOIN sent s ON c.id = s.id
WHERE s.sent_on_date IS DISTINCT FROM c.current_on_date OR s.sent_balance IS DISTINCT FROM c.current_balance
