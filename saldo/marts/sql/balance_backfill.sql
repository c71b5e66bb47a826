-- uses: quarter_balances
SELECT * FROM quarter_balances WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
