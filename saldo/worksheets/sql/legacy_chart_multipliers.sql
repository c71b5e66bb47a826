SELECT *, (SELECT count(*) FROM md_ledger_account_s
           WHERE left(ledger_account::VARCHAR, 1) = first_digit) AS chart_rows
FROM (
    SELECT left(account_number, 1) AS first_digit, count(*) AS account_versions
    FROM md_account_d GROUP BY ALL
)
