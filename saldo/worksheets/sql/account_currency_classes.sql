SELECT account_rk, data_actual_date, currency_code, currency_code IN ('810', '643') AS is_ruble
FROM md_account_d
