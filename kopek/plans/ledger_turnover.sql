-- Opening balance, inflow, outflow and closing balance per month and ledger (brute force).
-- DuckDB check over the tables as views named after them.
WITH daily AS (
    SELECT b.account_id, a.ledger_account AS ledger, b.on_date,
           max(TRY_CAST(round(b.balance_out_rub, 2) AS DECIMAL(25,2))) AS balance
    FROM balance_history b JOIN bank_accounts a ON a.id = b.account_id
    WHERE b.on_date IS NOT NULL AND a.ledger_account IS NOT NULL
      AND TRY_CAST(round(b.balance_out_rub, 2) AS DECIMAL(25,2)) IS NOT NULL
    GROUP BY ALL
),
movements AS (
    SELECT ledger, on_date,
           balance - coalesce(lag(balance) OVER (PARTITION BY account_id ORDER BY on_date), 0) AS change
    FROM daily
),
months AS (
    SELECT CAST(d AS DATE) AS month, CAST(d + INTERVAL 1 MONTH AS DATE) AS following
    FROM generate_series(DATE '2019-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) g(d)
)
SELECT month, ledger,
       CAST(coalesce(sum(change) FILTER (on_date < month), 0) AS DECIMAL(38,2)) AS opening,
       CAST(coalesce(sum(change) FILTER (on_date >= month AND change > 0), 0) AS DECIMAL(38,2)) AS inflow,
       CAST(coalesce(-sum(change) FILTER (on_date >= month AND change < 0), 0) AS DECIMAL(38,2)) AS outflow,
       CAST(sum(change) AS DECIMAL(38,2)) AS closing
FROM months JOIN movements ON on_date < following
GROUP BY month, ledger
