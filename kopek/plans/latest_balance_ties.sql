-- Accounts whose latest place holds several different balances.
-- DuckDB check over the tables as views named after them.
WITH place AS (
    SELECT account_id, bool_or(on_date IS NULL) AS undated, max(on_date) AS last_date
    FROM balance_history GROUP BY account_id
),
at_place AS (
    SELECT b.account_id, b.on_date, b.balance_out_rub
    FROM balance_history b JOIN place p ON p.account_id = b.account_id
    WHERE (p.undated AND b.on_date IS NULL) OR (NOT p.undated AND b.on_date = p.last_date)
)
SELECT account_id AS id, any_value(on_date) AS on_date,
       count(DISTINCT balance_out_rub) + max(CASE WHEN balance_out_rub IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       max(balance_out_rub) AS winner
FROM at_place GROUP BY account_id
HAVING count(DISTINCT balance_out_rub) + max(CASE WHEN balance_out_rub IS NULL THEN 1 ELSE 0 END) >= 2
