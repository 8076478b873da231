-- Latest balance per account, unrounded, sorted by account.
-- The latest row is the undated one if any, else the one with the greatest
-- date; among rows on that date the larger balance wins and NULL loses.
-- {balance}: account_id, on_date, balance_out_rub.
SELECT
    account_id AS id,
    max(struct(on_date IS NULL AS undated, on_date, balance_out_rub)).balance_out_rub AS act_balance
FROM {balance}
GROUP BY account_id
ORDER BY id
