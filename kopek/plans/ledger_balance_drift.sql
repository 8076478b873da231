-- Month-over-month change of each ledger's month-end total (brute force).
-- DuckDB check over the tables as views named after them.
WITH history AS (
    WITH months AS (
        SELECT CAST(last_day(d) AS DATE) AS month_end
        FROM generate_series(DATE '2019-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) g(d)
    ),
    ranked AS (
        SELECT m.month_end, b.account_id, b.balance_out_rub,
               row_number() OVER (PARTITION BY m.month_end, b.account_id
                                  ORDER BY b.on_date DESC, b.balance_out_rub DESC NULLS LAST) AS rn
        FROM months m JOIN balance_history b ON b.on_date IS NOT NULL AND b.on_date <= m.month_end
    )
    SELECT r.month_end, a.ledger_account AS ledger, count(*) AS accounts,
           CAST(sum(TRY_CAST(round(r.balance_out_rub, 2) AS DECIMAL(25,2))) AS DECIMAL(35,2)) AS total
    FROM ranked r JOIN bank_accounts a ON a.id = r.account_id
    WHERE r.rn = 1 AND a.ledger_account IS NOT NULL
    GROUP BY r.month_end, a.ledger_account
)
SELECT month_end, ledger, total, previous,
       CAST(total - previous AS DECIMAL(35,2)) AS change,
       CASE WHEN previous <> 0 THEN CAST(total - previous AS DOUBLE) / abs(CAST(previous AS DOUBLE)) END AS change_ratio
FROM (SELECT *, lag(total) OVER (PARTITION BY ledger ORDER BY month_end) AS previous FROM history)
