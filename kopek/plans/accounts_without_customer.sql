-- Accounts with no known customer.
-- DuckDB check over the tables as views named after them.
SELECT id, customer_id, account_number, ledger_account FROM bank_accounts a
WHERE customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM bank_customers c WHERE c.id = a.customer_id)
