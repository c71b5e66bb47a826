-- uses: counted_legs
SELECT oper_date AS on_date, account_rk,
       coalesce(sum(amount) FILTER (side = 'credit'), 0)::DECIMAL(23, 8) AS credit_amount,
       round(coalesce(sum(amount * rate) FILTER (side = 'credit'), 0), 8)::DECIMAL(23, 8)
           AS credit_amount_rub,
       coalesce(sum(amount) FILTER (side = 'debit'), 0)::DECIMAL(23, 8) AS debet_amount,
       round(coalesce(sum(amount * rate) FILTER (side = 'debit'), 0), 8)::DECIMAL(23, 8)
           AS debet_amount_rub
FROM counted_legs
GROUP BY ALL
