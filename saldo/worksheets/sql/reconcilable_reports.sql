SELECT on_date + 1 AS report_date, count(*) AS accounts,
       (on_date + 1 - INTERVAL 1 MONTH)::DATE AS from_date, on_date AS to_date
FROM ft_balance_f
GROUP BY on_date
