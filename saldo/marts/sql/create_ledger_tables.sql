-- uses: turnover_backfill, balance_backfill, form101
SELECT layer, table_name, array_to_string(names, ',') AS column_names, row_count
FROM (VALUES
    ('ds', 'ft_balance_f', (SELECT count(*) FROM ft_balance_f),
        ARRAY(SELECT column_name FROM (DESCRIBE ft_balance_f))),
    ('ds', 'ft_posting_f', (SELECT count(*) FROM ft_posting_f),
        ARRAY(SELECT column_name FROM (DESCRIBE ft_posting_f))),
    ('ds', 'md_account_d', (SELECT count(*) FROM md_account_d),
        ARRAY(SELECT column_name FROM (DESCRIBE md_account_d))),
    ('ds', 'md_currency_d', (SELECT count(*) FROM md_currency_d),
        ARRAY(SELECT column_name FROM (DESCRIBE md_currency_d))),
    ('ds', 'md_exchange_rate_d', (SELECT count(*) FROM md_exchange_rate_d),
        ARRAY(SELECT column_name FROM (DESCRIBE md_exchange_rate_d))),
    ('ds', 'md_ledger_account_s', (SELECT count(*) FROM md_ledger_account_s),
        ARRAY(SELECT column_name FROM (DESCRIBE md_ledger_account_s))),
    ('logs', 'etl_log', (SELECT count(*) FROM etl_log),
        ARRAY(SELECT column_name FROM (DESCRIBE etl_log))),
    ('logs', 'process_log', (SELECT count(*) FROM process_log),
        ARRAY(SELECT column_name FROM (DESCRIBE process_log))),
    ('dm', 'dm_account_turnover_f', 0,
        ARRAY(SELECT column_name FROM (DESCRIBE FROM turnover_backfill))),
    ('dm', 'dm_account_balance_f', 0,
        ARRAY(SELECT column_name FROM (DESCRIBE FROM balance_backfill))),
    ('dm', 'dm_f101_round_f', 0, ARRAY(SELECT column_name FROM (DESCRIBE FROM form101)))
) AS stored(layer, table_name, row_count, names)
