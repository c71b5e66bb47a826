-- uses: rate_days
SELECT currency_rk, on_date, coalesce(r.rate, 1) AS rate, rate_start, r.rate IS NULL AS is_fallback
FROM (
    SELECT currency_rk,
           unnest(generate_series(DATE '2017-12-31', DATE '2018-03-31', INTERVAL 1 DAY))::DATE
               AS on_date
    FROM (SELECT currency_rk FROM md_exchange_rate_d UNION SELECT currency_rk FROM md_account_d)
)
LEFT JOIN rate_days r USING (currency_rk, on_date)
