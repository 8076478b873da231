-- Unrounded latest balance per account, sorted by account.
-- DuckDB check over the tables as views named after them.
SELECT account_id AS id, balance_out_rub AS act_balance
FROM (
    SELECT account_id, balance_out_rub,
           row_number() OVER (PARTITION BY account_id
                              ORDER BY on_date DESC NULLS FIRST, balance_out_rub DESC NULLS LAST) AS rn
    FROM balance_history
)
WHERE rn = 1
ORDER BY id
