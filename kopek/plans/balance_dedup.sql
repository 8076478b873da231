-- Balance history with exact repeated rows collapsed.
-- DuckDB check over the tables as views named after them.
SELECT DISTINCT account_id, on_date, balance_out_rub, loaded_at FROM balance_history
