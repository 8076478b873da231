-- Customer accounts with their latest balance.
-- DuckDB check over the tables as views named after them.
WITH customer_accounts AS (
    SELECT c.name, a.account_number, a.ledger_account AS ledger, a.id
    FROM bank_accounts a
    JOIN bank_customers c ON a.customer_id = c.id
),
ranked_balance AS (
    SELECT account_id, balance_out_rub,
           row_number() OVER (PARTITION BY account_id
                              ORDER BY on_date DESC NULLS FIRST, balance_out_rub DESC NULLS LAST) AS rn
    FROM balance_history
),
latest AS (
    SELECT account_id AS id, TRY_CAST(round(balance_out_rub, 2) AS DECIMAL(25,2)) AS act_balance
    FROM ranked_balance WHERE rn = 1
)
SELECT ca.id, ca.name, ca.account_number, ca.ledger, l.act_balance
FROM customer_accounts ca
LEFT JOIN latest l ON l.id = ca.id
