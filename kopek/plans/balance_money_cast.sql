-- Every balance row with its amount rounded to kopecks.
-- DuckDB check over the tables as views named after them.
SELECT account_id, on_date, balance_out_rub,
       TRY_CAST(round(balance_out_rub, 2) AS DECIMAL(25,2)) AS money
FROM balance_history
