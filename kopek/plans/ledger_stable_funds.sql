-- The lowest and highest total of each ledger over all days of each year (day by day).
-- DuckDB check over the tables as views named after them.
WITH daily AS (
    SELECT b.account_id, a.ledger_account AS ledger, b.on_date,
           max(TRY_CAST(round(b.balance_out_rub, 2) AS DECIMAL(25,2))) AS balance
    FROM balance_history b JOIN bank_accounts a ON a.id = b.account_id
    WHERE b.on_date IS NOT NULL AND a.ledger_account IS NOT NULL
      AND TRY_CAST(round(b.balance_out_rub, 2) AS DECIMAL(25,2)) IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT ledger, on_date, sum(change) AS change
    FROM (
        SELECT ledger, on_date,
               balance - coalesce(lag(balance) OVER (PARTITION BY account_id ORDER BY on_date), 0) AS change
        FROM daily
    )
    GROUP BY ALL
),
totals AS (
    SELECT ledger, CAST(d AS DATE) AS day, CAST(sum(change) AS DECIMAL(38,2)) AS total
    FROM generate_series(DATE '2019-01-01', DATE '2024-12-31', INTERVAL 1 DAY) g(d) JOIN changes ON on_date <= d
    GROUP BY ALL
)
SELECT CAST(year(day) AS INT) AS year, ledger,
       min(total) AS lowest, first(day ORDER BY total, day) AS lowest_on,
       max(total) AS highest, first(day ORDER BY total DESC, day) AS highest_on
FROM totals
GROUP BY ALL
