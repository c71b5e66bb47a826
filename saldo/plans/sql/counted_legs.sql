-- uses: all_legs, account_days, rate_days
SELECT l.*, a.ledger_account, a.currency_rk, a.char_type, a.is_ruble,
       r.rate_start, r.rate AS quoted_rate, coalesce(r.rate, 1) AS rate,
       round(amount * coalesce(r.rate, 1), 8)::DECIMAL(23, 8) AS amount_rub
FROM all_legs l
JOIN account_days a ON (a.account_rk, a.on_date) = (l.account_rk, l.oper_date)
LEFT JOIN rate_days r ON r.currency_rk = a.currency_rk AND r.on_date = l.oper_date
