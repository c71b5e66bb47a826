-- uses: last_sent_values
SELECT coalesce(key_date, data_actual_date) AS data_actual_date,
       coalesce(sent['data_actual_end_date']::DATE, data_actual_end_date) AS data_actual_end_date,
       coalesce(key_id, account_rk) AS account_rk,
       coalesce(sent['account_number'], account_number) AS account_number,
       coalesce(sent['char_type'], char_type) AS char_type,
       coalesce(sent['currency_rk']::BIGINT, currency_rk) AS currency_rk,
       coalesce(sent['currency_code'], currency_code) AS currency_code
FROM md_account_d
FULL JOIN (FROM last_sent_values WHERE feed = 'md_account_d')
    ON key_date = data_actual_date AND key_id = account_rk
