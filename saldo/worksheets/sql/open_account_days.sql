-- uses: account_days
SELECT on_date, account_rk FROM account_days
WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
