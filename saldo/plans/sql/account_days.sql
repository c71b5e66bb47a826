-- uses: calendar
SELECT on_date, a.*, left(account_number, 5) AS ledger_account,
       currency_code IN ('810', '643') AS is_ruble
FROM calendar
JOIN md_account_d a ON on_date BETWEEN data_actual_date AND data_actual_end_date
QUALIFY row_number() OVER (PARTITION BY on_date, account_rk ORDER BY data_actual_date DESC) = 1
