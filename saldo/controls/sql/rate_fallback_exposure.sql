-- uses: counted_legs
SELECT oper_date, currency_rk, if(rate_start IS NULL, 'no_rate', 'null_rate') AS reason,
       count(*) AS legs, count(DISTINCT account_rk) AS accounts,
       coalesce(sum(abs(l.amount)), 0)::DECIMAL(23, 8) AS amount
FROM counted_legs l
WHERE NOT is_ruble AND quoted_rate IS NULL
GROUP BY ALL
