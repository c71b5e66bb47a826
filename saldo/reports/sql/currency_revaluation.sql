-- uses: balance_backfill, account_days, rate_days
SELECT account_rk, currency_rk, char_type, balance_out, balance_out_rub AS carried_rub,
       coalesce(r.rate, 1) AS rate,
       round(balance_out * coalesce(r.rate, 1), 8)::DECIMAL(23, 8) AS revalued_rub,
       (if(char_type = 'А', 1, -1) * (revalued_rub - carried_rub))::DECIMAL(23, 8) AS gain_rub
FROM balance_backfill
JOIN account_days USING (on_date, account_rk)
LEFT JOIN rate_days r USING (on_date, currency_rk)
WHERE on_date = DATE '2018-01-31' AND NOT is_ruble AND balance_out IS NOT NULL
