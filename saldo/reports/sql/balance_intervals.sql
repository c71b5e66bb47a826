-- uses: quarter_balances
SELECT account_rk, min(on_date) AS from_date, max(on_date) AS to_date, balance_out, balance_out_rub
FROM (
    SELECT *, on_date - row_number() OVER (
                  PARTITION BY account_rk, balance_out, balance_out_rub ORDER BY on_date)::INT AS span
    FROM quarter_balances
    WHERE on_date >= DATE '2018-01-01'
)
GROUP BY account_rk, balance_out, balance_out_rub, span
