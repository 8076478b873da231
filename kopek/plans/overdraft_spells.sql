-- Every unbroken spell that an account spent below zero.
-- DuckDB check over the tables as views named after them.
WITH daily AS (
    SELECT account_id, on_date, max(TRY_CAST(round(balance_out_rub, 2) AS DECIMAL(25,2))) AS balance
    FROM balance_history
    WHERE on_date IS NOT NULL AND TRY_CAST(round(balance_out_rub, 2) AS DECIMAL(25,2)) IS NOT NULL
    GROUP BY ALL
),
below AS (
    SELECT account_id, on_date, balance,
           (SELECT min(o.on_date) FROM daily o
            WHERE o.account_id = d.account_id AND o.on_date > d.on_date AND o.balance >= 0) AS ended_on
    FROM daily d
    WHERE balance < 0
)
SELECT account_id AS id, min(on_date) AS first_day, ended_on, CAST(ended_on - min(on_date) AS INT) AS days,
       min(balance) AS lowest, first(on_date ORDER BY balance, on_date) AS lowest_on
FROM below
GROUP BY account_id, ended_on
