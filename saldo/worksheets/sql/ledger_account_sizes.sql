-- uses: latest_account_versions
SELECT left(account_number, 5) AS ledger_account, count(*) AS accounts
FROM latest_account_versions
GROUP BY ALL
