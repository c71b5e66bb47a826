-- uses: account_days, quarter_balances
SELECT a.on_date, a.account_rk, char_type, balance_out, balance_out_rub
FROM account_days a
LEFT JOIN quarter_balances b ON b.account_rk = a.account_rk AND b.on_date + 1 = a.on_date
WHERE a.on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
