-- uses: exact_balances, exact_rates
WITH closed_rates AS (
    SELECT currency_rk, first(rate ORDER BY rate_start DESC) AS rate
    FROM exact_rates
    WHERE DATE '2017-12-31' BETWEEN rate_start AND rate_end
    GROUP BY ALL
)
SELECT DATE '2017-12-31' AS on_date, account_rk, b.on_date AS source_date, balance_out,
       round(balance_out * coalesce(rate, 1), 8)::DECIMAL(23, 8) AS balance_out_rub,
       count(*) OVER (PARTITION BY account_rk) > 1 AS key_clash
FROM exact_balances b
LEFT JOIN closed_rates USING (currency_rk)
