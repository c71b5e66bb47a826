-- uses: account_sheets, balance_backfill
WITH open_days AS (SELECT account_rk, list(day(on_date)) AS days FROM balance_backfill GROUP BY ALL)
SELECT account_rk, ledger_account, char_type,
       (balance_in_rub + if(char_type = 'А', 1, -1) * (turn_deb_rub - turn_cre_rub))::DECIMAL(23, 8)
           AS expected_rub,
       balance_out_rub, (balance_out_rub - expected_rub)::DECIMAL(23, 8) AS difference_rub,
       CASE WHEN days IS NULL OR 31 NOT IN days THEN 'closed' WHEN 1 NOT IN days THEN 'opened_late'
            WHEN len(days) < 31 THEN 'gap' ELSE 'side_changed' END AS cause
FROM account_sheets
LEFT JOIN open_days USING (account_rk)
WHERE to_date = DATE '2018-01-31' AND char_type IN ('А', 'П') AND difference_rub <> 0
