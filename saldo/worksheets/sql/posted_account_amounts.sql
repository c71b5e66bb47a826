-- uses: all_legs
SELECT oper_date AS on_date, account_rk, count(*) AS legs,
       coalesce(sum(amount) FILTER (side = 'credit'), 0)::DECIMAL(23, 8) AS credit_amount,
       coalesce(sum(amount) FILTER (side = 'debit'), 0)::DECIMAL(23, 8) AS debet_amount
FROM all_legs
GROUP BY ALL
