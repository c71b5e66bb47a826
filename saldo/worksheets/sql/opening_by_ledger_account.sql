-- uses: form101
SELECT ledger_account, characteristic AS char_type, COLUMNS('^balance_in') FROM form101
