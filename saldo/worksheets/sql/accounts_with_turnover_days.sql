-- uses: latest_account_versions, turnover_backfill
SELECT account_rk, char_type, on_date, COLUMNS('amount')
FROM latest_account_versions
LEFT JOIN turnover_backfill USING (account_rk)
