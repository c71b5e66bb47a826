-- uses: balance_backfill, exact_balances
SELECT account_rk, c.balance_out AS computed, r.balance_out AS reported,
       (computed - reported)::DECIMAL(23, 8) AS difference,
       CASE WHEN r.on_date IS NULL THEN 'not_reported' WHEN c.on_date IS NULL THEN 'not_computed'
            WHEN abs(difference) < 0.01 THEN 'match' WHEN abs(difference) >= 0.01 THEN 'differs'
            ELSE 'unknown' END AS status
FROM (FROM balance_backfill WHERE on_date = DATE '2018-01-31') c
FULL JOIN (FROM exact_balances WHERE on_date = DATE '2018-01-31') r USING (account_rk)
