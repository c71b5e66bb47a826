-- uses: latest_account_versions
SELECT account_rk, left(account_number, 5) AS ledger_account,
       first(chapter ORDER BY start_date DESC) AS chapter
FROM latest_account_versions
LEFT JOIN md_ledger_account_s c
    ON c.ledger_account::VARCHAR = left(account_number, 5)
   AND start_date <= DATE '2018-01-31' AND coalesce(end_date >= DATE '2018-01-01', true)
GROUP BY ALL
