-- One statement per customer who owns an account, as the standard formatter writes it.
-- DuckDB check over the tables as views named after them.
WITH ranked_balance AS (
    SELECT account_id, balance_out_rub,
           row_number() OVER (PARTITION BY account_id
                              ORDER BY on_date DESC NULLS FIRST, balance_out_rub DESC NULLS LAST) AS rn
    FROM balance_history
),
latest AS (
    SELECT account_id, TRY_CAST(round(balance_out_rub, 2) AS DECIMAL(25,2)) AS act_balance FROM ranked_balance WHERE rn = 1
)
SELECT c.id, concat('ФИО: ', coalesce(c.name, 'null'), chr(10), string_agg(
    concat('Лицевой счет клиента: ', coalesce(a.account_number, 'null'), chr(10),
           'Актуальный баланс по лицевому счету: ', coalesce(CAST(l.act_balance AS VARCHAR), 'null'), chr(10)),
    '' ORDER BY a.account_number NULLS FIRST, a.id)) AS statement
FROM bank_customers c
JOIN bank_accounts a ON a.customer_id = c.id
LEFT JOIN latest l ON l.account_id = a.id
GROUP BY c.id, c.name
