-- uses: account_days, all_turnovers
SELECT on_date, account_rk, char_type,
       (CASE char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 END * (debet_amount - credit_amount))
           ::DECIMAL(23, 8) AS movement
FROM all_turnovers
JOIN account_days USING (on_date, account_rk)
