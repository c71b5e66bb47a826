-- uses: quarter_balances
SELECT account_rk, balance_out,
       account_rk IN (
           SELECT account_rk FROM quarter_balances
           WHERE on_date >= DATE '2018-03-01' AND balance_out < 0) AS went_negative
FROM quarter_balances
WHERE on_date = DATE '2018-02-28' AND balance_out >= 0
