-- Customer accounts with no balance history.
-- DuckDB check over the tables as views named after them.
WITH customer_accounts AS (
    SELECT c.name, a.account_number, a.ledger_account AS ledger, a.id
    FROM bank_accounts a
    JOIN bank_customers c ON a.customer_id = c.id
)
SELECT id, name, account_number, ledger FROM customer_accounts ca
WHERE NOT EXISTS (SELECT 1 FROM balance_history b WHERE b.account_id = ca.id)
