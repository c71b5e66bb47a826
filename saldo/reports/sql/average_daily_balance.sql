-- uses: quarter_balances
SELECT date_trunc('month', on_date)::DATE AS month, account_rk, count(*) AS days,
       sum(balance_out_rub)::VARCHAR::DOUBLE / count(*) AS average_rub,
       min(balance_out_rub) AS min_rub, max(balance_out_rub) AS max_rub,
       first(on_date ORDER BY balance_out_rub DESC, on_date) AS max_date
FROM quarter_balances
WHERE on_date >= DATE '2018-01-01' AND balance_out_rub IS NOT NULL
GROUP BY ALL
