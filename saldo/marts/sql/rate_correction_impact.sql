-- uses: loaded_rates, counted_legs
WITH corrected AS (WITH md_exchange_rate_d AS (FROM loaded_rates) FROM ({counted_legs}))
SELECT o.oper_date AS on_date, o.account_rk, o.currency_rk, o.rate AS old_rate, n.rate AS new_rate,
       coalesce(round(sum(n.amount * n.rate) FILTER (side = 'credit'), 8)
                - round(sum(o.amount * o.rate) FILTER (side = 'credit'), 8), 0)::DECIMAL(23, 8)
           AS credit_change_rub,
       coalesce(round(sum(n.amount * n.rate) FILTER (side = 'debit'), 8)
                - round(sum(o.amount * o.rate) FILTER (side = 'debit'), 8), 0)::DECIMAL(23, 8)
           AS debet_change_rub
FROM counted_legs o
JOIN corrected n USING (posting_id, side)
GROUP BY ALL
HAVING credit_change_rub <> 0 OR debet_change_rub <> 0
