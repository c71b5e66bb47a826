-- uses: opening_balance_as_written, turnover_as_written, account_days
WITH RECURSIVE opening AS (
    SELECT on_date, account_rk, balance_out, balance_out_rub
    FROM opening_balance_as_written
    WHERE source_date = on_date
), moves AS (
    SELECT on_date, account_rk, CASE char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 END AS direction,
           coalesce(debet_amount, 0) - coalesce(credit_amount, 0) AS net,
           coalesce(debet_amount_rub, 0) - coalesce(credit_amount_rub, 0) AS net_rub
    FROM account_days LEFT JOIN turnover_as_written USING (on_date, account_rk)
), rolled AS (
    SELECT DISTINCT DATE '2017-12-31' AS on_date, account_rk, balance_out, balance_out_rub
    FROM md_account_d LEFT JOIN opening USING (account_rk)
    UNION ALL
    SELECT y.on_date + 1, y.account_rk,
           coalesce(balance_out, 0) + direction * net, coalesce(balance_out_rub, 0) + direction * net_rub
    FROM rolled y
    LEFT JOIN moves m ON m.account_rk = y.account_rk AND m.on_date = y.on_date + 1
    WHERE y.on_date < DATE '2018-01-31'
)
SELECT rolled.*, count(*) > 1 AS key_clash
FROM rolled JOIN md_account_d USING (account_rk)
WHERE on_date > DATE '2017-12-31' AND on_date BETWEEN data_actual_date AND data_actual_end_date
GROUP BY ALL
UNION ALL
SELECT *, false FROM opening
