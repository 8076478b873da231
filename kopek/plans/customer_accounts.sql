-- Customers joined to the accounts they own.
-- DuckDB check over the tables as views named after them.
WITH customer_accounts AS (
    SELECT c.name, a.account_number, a.ledger_account AS ledger, a.id
    FROM bank_accounts a
    JOIN bank_customers c ON a.customer_id = c.id
)
SELECT name, account_number, ledger, id FROM customer_accounts
