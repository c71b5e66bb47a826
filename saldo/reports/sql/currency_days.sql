-- uses: calendar
SELECT on_date, currency_rk, code_iso_char
FROM calendar
JOIN md_currency_d ON on_date BETWEEN data_actual_date AND coalesce(data_actual_end_date, on_date)
QUALIFY row_number() OVER (PARTITION BY on_date, currency_rk ORDER BY data_actual_date DESC) = 1
