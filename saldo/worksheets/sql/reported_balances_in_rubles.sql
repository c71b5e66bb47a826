-- uses: exact_balances, rate_days
SELECT b.*, coalesce(r.rate, 1) AS rate,
       round(balance_out * coalesce(r.rate, 1), 8)::DECIMAL(23, 8) AS balance_out_rub
FROM exact_balances b
LEFT JOIN rate_days r USING (on_date, currency_rk)
