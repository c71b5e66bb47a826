-- uses: quarter_balances, all_turnovers
SELECT * FROM quarter_balances SEMI JOIN all_turnovers USING (on_date, account_rk)
WHERE on_date >= DATE '2018-01-01'
