-- uses: balance_backfill, account_days, rate_days, currency_days
WITH held AS (
    SELECT on_date, currency_rk,
           sum(if(char_type = 'А', balance_out, 0))::DECIMAL(23, 8) AS assets,
           sum(if(char_type = 'П', balance_out, 0))::DECIMAL(23, 8) AS liabilities
    FROM balance_backfill
    JOIN account_days USING (on_date, account_rk)
    WHERE NOT is_ruble AND balance_out IS NOT NULL
    GROUP BY ALL
)
SELECT on_date, currency_rk, code_iso_char, assets, liabilities,
       (assets - liabilities)::DECIMAL(23, 8) AS net_position,
       round(net_position * coalesce(rate, 1), 8)::DECIMAL(23, 8) AS net_position_rub
FROM held
LEFT JOIN rate_days USING (on_date, currency_rk)
LEFT JOIN currency_days USING (on_date, currency_rk)
