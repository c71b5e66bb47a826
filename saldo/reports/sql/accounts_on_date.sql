-- uses: account_days, currency_days
SELECT account_rk, account_number, char_type, currency_rk, is_ruble, code_iso_char,
       a.ledger_account, chapter, section_number, ledger1_account, ledger_account_name
FROM account_days a
LEFT JOIN currency_days USING (on_date, currency_rk)
LEFT JOIN md_ledger_account_s c
    ON c.ledger_account::VARCHAR = a.ledger_account
   AND on_date BETWEEN start_date AND coalesce(end_date, on_date)
WHERE on_date = DATE '2018-01-31'
QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY start_date DESC) = 1
