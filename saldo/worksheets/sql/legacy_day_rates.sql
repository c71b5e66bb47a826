-- uses: exact_rates
SELECT on_date, postings, currency_rk, coalesce(rate, 1) AS rate
FROM (SELECT oper_date AS on_date, count(*) AS postings FROM ft_posting_f GROUP BY ALL)
LEFT JOIN exact_rates ON on_date BETWEEN rate_start AND coalesce(rate_end, on_date)
QUALIFY row_number() OVER (PARTITION BY on_date ORDER BY rate_start DESC, currency_rk) = 1
