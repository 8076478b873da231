-- Contract line texts that occur more than once.
-- DuckDB check over the tables as views named after them.
SELECT line, count(*) AS copies FROM contract_lines GROUP BY line HAVING count(*) >= 2
