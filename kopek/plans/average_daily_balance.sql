-- Each account's average end-of-day balance over 2023, day by day (brute force).
-- DuckDB check over the tables as views named after them.
WITH daily AS (
    SELECT account_id, on_date, max(TRY_CAST(round(balance_out_rub, 2) AS DECIMAL(25,2))) AS balance
    FROM balance_history
    WHERE on_date IS NOT NULL AND TRY_CAST(round(balance_out_rub, 2) AS DECIMAL(25,2)) IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT account_id, CAST(d AS DATE) AS day
    FROM (SELECT DISTINCT account_id FROM daily), generate_series(DATE '2023-01-01', DATE '2023-12-31', INTERVAL 1 DAY) g(d)
),
held AS (
    SELECT days.account_id, CAST(balance * 100 AS HUGEINT) AS kopecks
    FROM days ASOF JOIN daily ON days.account_id = daily.account_id AND days.day >= daily.on_date
),
totals AS (
    SELECT account_id, CAST(count(*) AS INTEGER) AS days, CAST(sum(kopecks) AS HUGEINT) AS total FROM held GROUP BY account_id
)
SELECT account_id AS id, days,
       CAST(CAST(sign(total) * ((2 * abs(total) + days) // (2 * days)) AS DECIMAL(28,0)) * 0.01 AS DECIMAL(25,2)) AS average
FROM totals
