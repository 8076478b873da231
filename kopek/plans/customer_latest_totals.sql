-- Per customer: number of accounts and total current balance.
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
SELECT c.id, c.name, count(*) AS accounts, CAST(sum(l.act_balance) AS DECIMAL(35,2)) AS total
FROM bank_customers c
JOIN bank_accounts a ON a.customer_id = c.id
LEFT JOIN latest l ON l.id = a.id
GROUP BY c.id, c.name
