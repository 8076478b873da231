-- Customers joined to the accounts they own, sorted by name.
-- DuckDB check over the tables as views named after them.
SELECT c.name, a.account_number, a.ledger_account AS ledger, a.id
FROM bank_accounts a
JOIN bank_customers c ON a.customer_id = c.id
ORDER BY c.name
