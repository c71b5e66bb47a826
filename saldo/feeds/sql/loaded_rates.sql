-- uses: last_sent_values
SELECT coalesce(key_date, data_actual_date) AS data_actual_date,
       if('data_actual_end_date' IN sent, sent['data_actual_end_date']::DATE, data_actual_end_date)
           AS data_actual_end_date,
       coalesce(key_id, currency_rk) AS currency_rk,
       if('reduced_cource' IN sent, sent['reduced_cource']::DOUBLE, reduced_cource) AS reduced_cource,
       if('code_iso_num' IN sent, sent['code_iso_num'], code_iso_num) AS code_iso_num
FROM md_exchange_rate_d
FULL JOIN (FROM last_sent_values WHERE feed = 'md_exchange_rate_d')
    ON key_date = data_actual_date AND key_id = currency_rk
