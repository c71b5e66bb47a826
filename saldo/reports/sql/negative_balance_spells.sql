-- uses: quarter_balances
SELECT account_rk, min(on_date) AS from_date, max(on_date) AS to_date, count(*) AS days,
       min(balance_out) AS lowest_balance, max(on_date) = DATE '2018-03-31' AS ongoing
FROM (
    SELECT *, on_date - row_number() OVER (PARTITION BY account_rk ORDER BY on_date)::INT AS spell
    FROM quarter_balances
    WHERE on_date >= DATE '2018-01-01' AND balance_out < 0
)
GROUP BY account_rk, spell
