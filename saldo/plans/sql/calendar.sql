-- Every day of the quarter and its eve, and any other day with a posting or a reported balance.
SELECT day::DATE AS on_date
FROM generate_series(DATE '2017-12-31', DATE '2018-03-31', INTERVAL 1 DAY) AS days(day)
UNION
SELECT oper_date FROM ft_posting_f
UNION
SELECT on_date FROM ft_balance_f
