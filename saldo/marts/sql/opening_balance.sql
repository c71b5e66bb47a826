-- uses: exact_balances, rate_days
SELECT on_date, account_rk, balance_out,
       round(balance_out * coalesce(rate, 1), 8)::DECIMAL(23, 8) AS balance_out_rub
FROM exact_balances
LEFT JOIN rate_days USING (on_date, currency_rk)
WHERE on_date = DATE '2017-12-31'
