-- The report rows: fanned-out accounts with latest balance and ledger total.
-- DuckDB check over the tables as views named after them.
WITH contract_fields AS (
    SELECT file_name, line_no, line,
           regexp_extract_all(line || ';', '("(?:[^"\\]|\\.)*"[^;]*|[^;"][^;]*|);', 1) AS f
    FROM contract_lines
    WHERE NOT regexp_full_match(line, '[\x00-\x20]*')
),
contract_text AS (
    SELECT file_name, line_no,
        CASE WHEN len(f) < 1 OR f[1] = '' THEN NULL WHEN regexp_full_match(f[1], '"(.*)"') THEN nullif(regexp_replace(substr(f[1], 2, length(f[1]) - 2), '\\(.)', '\1', 'g'), '') ELSE f[1] END AS name,
        CASE WHEN len(f) < 2 OR f[2] = '' THEN NULL WHEN regexp_full_match(f[2], '"(.*)"') THEN nullif(regexp_replace(substr(f[2], 2, length(f[2]) - 2), '\\(.)', '\1', 'g'), '') ELSE f[2] END AS birth_date,
        CASE WHEN len(f) < 3 OR f[3] = '' THEN NULL WHEN regexp_full_match(f[3], '"(.*)"') THEN nullif(regexp_replace(substr(f[3], 2, length(f[3]) - 2), '\\(.)', '\1', 'g'), '') ELSE f[3] END AS inn,
        CASE WHEN len(f) < 4 OR f[4] = '' THEN NULL WHEN regexp_full_match(f[4], '"(.*)"') THEN nullif(regexp_replace(substr(f[4], 2, length(f[4]) - 2), '\\(.)', '\1', 'g'), '') ELSE f[4] END AS passport,
        CASE WHEN len(f) < 5 OR f[5] = '' THEN NULL WHEN regexp_full_match(f[5], '"(.*)"') THEN nullif(regexp_replace(substr(f[5], 2, length(f[5]) - 2), '\\(.)', '\1', 'g'), '') ELSE f[5] END AS branch,
        CASE WHEN len(f) < 6 OR f[6] = '' THEN NULL WHEN regexp_full_match(f[6], '"(.*)"') THEN nullif(regexp_replace(substr(f[6], 2, length(f[6]) - 2), '\\(.)', '\1', 'g'), '') ELSE f[6] END AS CN,
        CASE WHEN len(f) < 7 OR f[7] = '' THEN NULL WHEN regexp_full_match(f[7], '"(.*)"') THEN nullif(regexp_replace(substr(f[7], 2, length(f[7]) - 2), '\\(.)', '\1', 'g'), '') ELSE f[7] END AS open_date,
        CASE WHEN len(f) < 8 OR f[8] = '' THEN NULL WHEN regexp_full_match(f[8], '"(.*)"') THEN nullif(regexp_replace(substr(f[8], 2, length(f[8]) - 2), '\\(.)', '\1', 'g'), '') ELSE f[8] END AS close_date,
        CASE WHEN len(f) < 9 OR f[9] = '' THEN NULL WHEN regexp_full_match(f[9], '"(.*)"') THEN nullif(regexp_replace(substr(f[9], 2, length(f[9]) - 2), '\\(.)', '\1', 'g'), '') ELSE f[9] END AS col9,
        CASE WHEN len(f) < 10 OR f[10] = '' THEN NULL WHEN regexp_full_match(f[10], '"(.*)"') THEN nullif(regexp_replace(substr(f[10], 2, length(f[10]) - 2), '\\(.)', '\1', 'g'), '') ELSE f[10] END AS col10
    FROM contract_fields
),
contracts AS (
    SELECT file_name, line_no, name,
        CASE WHEN regexp_full_match(birth_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN CAST(try_strptime(birth_date, '%d.%m.%Y') AS DATE) END AS birth_date,
        inn, passport, branch, CN,
        CASE WHEN regexp_full_match(open_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN CAST(try_strptime(open_date, '%d.%m.%Y') AS DATE) END AS open_date,
        CASE WHEN regexp_full_match(close_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN CAST(try_strptime(close_date, '%d.%m.%Y') AS DATE) END AS close_date,
        CASE WHEN regexp_full_match(col9, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(col9 AS DOUBLE) END AS col9,
        col10
    FROM contract_text
),
customer_accounts AS (
    SELECT c.name, a.account_number, a.ledger_account AS ledger, a.id
    FROM bank_accounts a
    JOIN bank_customers c ON a.customer_id = c.id
),
ranked_balance AS (
    SELECT account_id, balance_out_rub,
           row_number() OVER (PARTITION BY account_id
                              ORDER BY on_date DESC NULLS FIRST, balance_out_rub DESC NULLS LAST) AS rn
    FROM balance_history
),
latest AS (
    SELECT account_id AS id, TRY_CAST(round(balance_out_rub, 2) AS DECIMAL(25,2)) AS act_balance
    FROM ranked_balance WHERE rn = 1
),
fanned AS (
    SELECT ca.name, ca.account_number, ca.ledger, ca.id, k.CN, l.act_balance
    FROM customer_accounts ca
    LEFT JOIN (SELECT name, CN FROM contracts WHERE name IS NOT NULL) k ON ca.name = k.name
    LEFT JOIN latest l ON l.id = ca.id
)
SELECT name, CN, account_number, ledger, id, act_balance,
       CAST(sum(act_balance) OVER (PARTITION BY ledger) AS DECIMAL(35,2)) AS sum_balance
FROM fanned
WHERE ledger IS NOT NULL
