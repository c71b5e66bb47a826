-- uses: exact_balances
SELECT date_trunc('month', on_date)::DATE AS month, currency_rk,
       coalesce(sum(balance_out), 0)::DECIMAL(23, 8) AS balance_out
FROM exact_balances
GROUP BY ALL
