-- Names held by two or more customers.
-- DuckDB check over the tables as views named after them.
SELECT name, count(*) AS customers FROM bank_customers
WHERE name IS NOT NULL
GROUP BY name HAVING count(*) >= 2
