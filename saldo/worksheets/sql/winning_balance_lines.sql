-- uses: good_values
FROM (
    SELECT delivery_no, line_no, key_date AS on_date, key_id AS account_rk,
           (max(value) FILTER (column_name = 'currency_rk'))::BIGINT AS currency_rk,
           (max(value) FILTER (column_name = 'balance_out'))::DOUBLE AS balance_out
    FROM good_values
    WHERE feed = 'ft_balance_f'
    GROUP BY ALL
)
QUALIFY line_no = max(line_no) OVER (PARTITION BY delivery_no, on_date, account_rk)
