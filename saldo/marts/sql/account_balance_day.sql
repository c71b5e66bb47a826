-- uses: quarter_balances
SELECT * FROM quarter_balances WHERE on_date = DATE '2018-01-01'
