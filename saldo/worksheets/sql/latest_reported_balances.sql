SELECT DATE '2018-01-31' AS as_of, account_rk, max(on_date) AS reported_on,
       last(balance_out ORDER BY on_date) AS balance_out
FROM ft_balance_f
WHERE on_date <= DATE '2018-01-31'
GROUP BY ALL
