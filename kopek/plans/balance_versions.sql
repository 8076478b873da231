-- Every balance as it was known over time.
-- DuckDB check over the tables as views named after them.
WITH loads AS (
    SELECT DISTINCT account_id, on_date, loaded_at FROM balance_history WHERE on_date IS NOT NULL
),
known AS (
    SELECT l.account_id, l.on_date, l.loaded_at,
           TRY_CAST(round(max(b.balance_out_rub), 2) AS DECIMAL(25,2)) AS balance
    FROM loads l JOIN balance_history b
      ON b.account_id = l.account_id AND b.on_date = l.on_date AND b.loaded_at <= l.loaded_at
    GROUP BY ALL
),
-- The known balance only rises, until it may become too large, so equal ones follow each other
-- except for the missing ones before the first number.
spans AS (
    SELECT account_id, on_date, balance, min(loaded_at) AS known_from
    FROM (
        SELECT *, count(balance) OVER (PARTITION BY account_id, on_date ORDER BY loaded_at) = 0 AS unknown FROM known
    )
    GROUP BY account_id, on_date, balance, unknown
)
SELECT account_id AS id, on_date, balance, known_from,
       lead(known_from) OVER (PARTITION BY account_id, on_date ORDER BY known_from) AS known_to
FROM spans
