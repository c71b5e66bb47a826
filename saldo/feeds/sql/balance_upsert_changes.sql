-- uses: good_values, feed_file_verdicts
WITH sent AS (
    SELECT delivery_no, line_no, key_date AS on_date, key_id AS account_rk, column_name, [value] AS box
    FROM good_values
    JOIN feed_file_verdicts USING (feed, delivery_no)
    WHERE accepted AND feed = 'ft_balance_f'
), states AS (
    SELECT k.delivery_no, on_date, account_rk, bool_or(s.delivery_no < k.delivery_no) AS sent_before,
           arg_max(box, (s.delivery_no, line_no))
               FILTER (column_name = 'currency_rk' AND s.delivery_no < k.delivery_no) AS old_currency,
           arg_max(box, (s.delivery_no, line_no)) FILTER (column_name = 'currency_rk') AS new_currency,
           arg_max(box, (s.delivery_no, line_no))
               FILTER (column_name = 'balance_out' AND s.delivery_no < k.delivery_no) AS old_balance,
           arg_max(box, (s.delivery_no, line_no)) FILTER (column_name = 'balance_out') AS new_balance
    FROM (SELECT DISTINCT delivery_no, on_date, account_rk FROM sent) k
    JOIN sent s USING (on_date, account_rk)
    WHERE s.delivery_no <= k.delivery_no
    GROUP BY ALL
)
SELECT delivery_no, on_date, account_rk,
       if(sent_before OR b.account_rk IS NOT NULL, 'update', 'insert') AS change,
       coalesce(old_currency::BIGINT[], [currency_rk])[1] AS old_currency_rk,
       coalesce(new_currency::BIGINT[], [currency_rk])[1] AS new_currency_rk,
       coalesce(old_balance::DOUBLE[], [balance_out])[1] AS old_balance_out,
       coalesce(new_balance::DOUBLE[], [balance_out])[1] AS new_balance_out
FROM states
LEFT JOIN ft_balance_f b USING (on_date, account_rk)
WHERE change = 'insert'
   OR old_currency_rk IS DISTINCT FROM new_currency_rk
   OR old_balance_out IS DISTINCT FROM new_balance_out
