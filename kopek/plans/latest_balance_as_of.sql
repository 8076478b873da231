-- Balance per account as of 2023-12-31.
-- DuckDB check over the tables as views named after them.
WITH ranked_dated AS (
    SELECT account_id, on_date, balance_out_rub,
           row_number() OVER (PARTITION BY account_id
                              ORDER BY on_date DESC, balance_out_rub DESC NULLS LAST) AS rn
    FROM balance_history
    WHERE on_date IS NOT NULL AND on_date <= DATE '2023-12-31'
),
latest AS (
    SELECT account_id AS id, on_date, TRY_CAST(round(balance_out_rub, 2) AS DECIMAL(25,2)) AS act_balance
    FROM ranked_dated WHERE rn = 1
)
SELECT id, on_date, act_balance FROM latest
