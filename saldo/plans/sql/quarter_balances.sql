-- The balance mart of the quarter, one day after another, including the opening day.
-- uses: opening_balance, account_days, all_turnovers
WITH RECURSIVE moves AS (
    SELECT on_date, account_rk,
           CASE char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 END AS direction,
           coalesce(debet_amount - credit_amount, 0) AS net,
           coalesce(debet_amount_rub - credit_amount_rub, 0) AS net_rub
    FROM account_days
    LEFT JOIN all_turnovers USING (on_date, account_rk)
    WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
), rolled AS (
    SELECT m.on_date, m.account_rk,
           (coalesce(o.balance_out, 0) + direction * net)::DECIMAL(23, 8) AS balance_out,
           (coalesce(o.balance_out_rub, 0) + direction * net_rub)::DECIMAL(23, 8) AS balance_out_rub
    FROM moves m
    LEFT JOIN opening_balance o ON o.account_rk = m.account_rk AND o.on_date + 1 = m.on_date
    WHERE NOT EXISTS (FROM moves y WHERE y.account_rk = m.account_rk AND y.on_date + 1 = m.on_date)
    UNION ALL
    SELECT m.on_date, m.account_rk,
           coalesce(y.balance_out, 0) + direction * net,
           coalesce(y.balance_out_rub, 0) + direction * net_rub
    FROM rolled y
    JOIN moves m ON m.account_rk = y.account_rk AND m.on_date = y.on_date + 1
)
SELECT * FROM rolled
UNION ALL
SELECT * FROM opening_balance
