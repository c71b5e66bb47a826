-- uses: account_sheets
SELECT account_rk, account_number, char_type, currency_code, turnover_days,
       balance_in, turn_deb, turn_cre, balance_out,
       balance_in_rub, turn_deb_rub, turn_cre_rub, balance_out_rub
FROM account_sheets
WHERE to_date = DATE '2018-01-31'
