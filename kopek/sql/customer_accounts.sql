-- The accounts of known customers, sorted by the customer's name.
-- An account without a customer_id, or with one that no customer has, is left out.
-- {customers}: id, name.  {accounts}: id, customer_id, account_number, ledger_account.
SELECT
    customer.name,
    account.account_number,
    account.ledger_account AS ledger,
    account.id
FROM {accounts} AS account
INNER JOIN {customers} AS customer ON customer.id = account.customer_id
ORDER BY customer.name
