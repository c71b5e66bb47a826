-- uses: account_days, all_turnovers
SELECT account_rk, char_type, COLUMNS('amount')
FROM account_days
LEFT JOIN all_turnovers USING (on_date, account_rk)
WHERE on_date = DATE '2018-01-31'
