SELECT * FROM (VALUES
    ('ft_balance_f', 'on_date,account_rk', (SELECT count(*) FROM (
        SELECT on_date, account_rk FROM ft_balance_f GROUP BY ALL HAVING count(*) > 1))),
    ('md_account_d', 'data_actual_date,account_rk', (SELECT count(*) FROM (
        SELECT data_actual_date, account_rk FROM md_account_d GROUP BY ALL HAVING count(*) > 1))),
    ('md_currency_d', 'currency_rk,data_actual_date', (SELECT count(*) FROM (
        SELECT currency_rk, data_actual_date FROM md_currency_d GROUP BY ALL HAVING count(*) > 1))),
    ('md_exchange_rate_d', 'data_actual_date,currency_rk', (SELECT count(*) FROM (
        SELECT data_actual_date, currency_rk FROM md_exchange_rate_d
        GROUP BY ALL HAVING count(*) > 1))),
    ('md_ledger_account_s', 'ledger_account,start_date', (SELECT count(*) FROM (
        SELECT ledger_account, start_date FROM md_ledger_account_s
        GROUP BY ALL HAVING count(*) > 1))),
    ('etl_log', 'log_id', (SELECT count(*) FROM (
        SELECT log_id FROM etl_log GROUP BY ALL HAVING count(*) > 1))),
    ('process_log', 'log_id', (SELECT count(*) FROM (
        SELECT log_id FROM process_log GROUP BY ALL HAVING count(*) > 1)))
) AS checked(table_name, column_names, violations)
