-- uses: counted_legs
SELECT oper_date AS on_date, currency_rk,
       coalesce(sum(if(side = 'debit', amount, -amount)), 0)::DECIMAL(23, 8) AS net_debit,
       round(coalesce(sum(if(side = 'debit', amount, -amount) * rate), 0), 8)::DECIMAL(23, 8)
           AS net_debit_rub
FROM counted_legs
GROUP BY ALL
