-- uses: valid_account_versions
SELECT *
FROM valid_account_versions
WHERE left(account_number, 5) IN (
    SELECT ledger_account::VARCHAR FROM md_ledger_account_s
    WHERE start_date <= DATE '2018-01-31' AND coalesce(end_date >= DATE '2018-01-31', true))
