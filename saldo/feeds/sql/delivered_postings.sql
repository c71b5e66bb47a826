-- The good lines of all posting files.
-- uses: good_values, feed_file_verdicts
SELECT delivery_no, accepted, sent['oper_date']::DATE AS oper_date,
       sent['credit_account_rk']::BIGINT AS credit_account_rk,
       sent['debet_account_rk']::BIGINT AS debet_account_rk,
       sent['credit_amount']::DOUBLE AS credit_amount, sent['debet_amount']::DOUBLE AS debet_amount
FROM (
    SELECT feed, delivery_no, line_no, map_from_entries(list((column_name, value))) AS sent
    FROM good_values
    WHERE feed = 'ft_posting_f'
    GROUP BY ALL
)
JOIN feed_file_verdicts USING (feed, delivery_no)
