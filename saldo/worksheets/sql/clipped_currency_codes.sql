-- uses: good_values
SELECT delivery_no, line_no, key_id AS currency_rk, value AS sent_code,
       left(coalesce(value, ''), 3) AS loaded_code,
       (SELECT count(*) FROM md_account_d a WHERE a.currency_rk = key_id) AS account_versions
FROM good_values
WHERE column_name = 'code_iso_char'
