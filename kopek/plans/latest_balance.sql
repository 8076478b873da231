-- Latest balance per account, rounded to kopecks.
-- DuckDB check over the tables as views named after them.
WITH ranked_balance AS (
    SELECT account_id, balance_out_rub,
           row_number() OVER (PARTITION BY account_id
                              ORDER BY on_date DESC NULLS FIRST, balance_out_rub DESC NULLS LAST) AS rn
    FROM balance_history
),
latest AS (
    SELECT account_id AS id, TRY_CAST(round(balance_out_rub, 2) AS DECIMAL(25,2)) AS act_balance
    FROM ranked_balance WHERE rn = 1
)
SELECT id, act_balance FROM latest
