-- uses: quarter_balances, account_days
SELECT on_date, sum(if(char_type = 'А', balance_out_rub, 0))::DECIMAL(23, 8) AS assets_rub,
       sum(if(char_type = 'П', balance_out_rub, 0))::DECIMAL(23, 8) AS liabilities_rub,
       (assets_rub - liabilities_rub)::DECIMAL(23, 8) AS gap_rub
FROM quarter_balances JOIN account_days USING (on_date, account_rk)
WHERE on_date >= DATE '2018-01-01'
GROUP BY ALL
