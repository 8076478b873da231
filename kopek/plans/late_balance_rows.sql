-- Balance rows loaded after the day grace_days + 1 (= 4) after their date.
-- DuckDB check over the tables as views named after them.
SELECT account_id, on_date, balance_out_rub, loaded_at,
       CAST(CAST(timezone('UTC', loaded_at) AS DATE) - on_date AS INTEGER) AS days_late
FROM balance_history
WHERE on_date IS NOT NULL
  AND epoch_us(loaded_at) > CAST(epoch(CAST(on_date AS TIMESTAMP)) AS BIGINT) * 1000000 + 4 * 86400000000
