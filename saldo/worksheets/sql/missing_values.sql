SELECT table_name, column_names, violations
FROM (
    SELECT 'ft_balance_f' AS table_name, count(*) - count(COLUMNS('on_date|account_rk'))
    FROM ft_balance_f
    UNION ALL BY NAME
    SELECT 'ft_posting_f' AS table_name, count(*) - count(COLUMNS('date|rk')) FROM ft_posting_f
    UNION ALL BY NAME
    SELECT 'md_account_d' AS table_name, count(*) - count(COLUMNS(*)) FROM md_account_d
    UNION ALL BY NAME
    SELECT 'md_currency_d' AS table_name, count(*) - count(COLUMNS('actual_date|rk'))
    FROM md_currency_d
    UNION ALL BY NAME
    SELECT 'md_exchange_rate_d' AS table_name, count(*) - count(COLUMNS('actual_date|rk'))
    FROM md_exchange_rate_d
    UNION ALL BY NAME
    SELECT 'md_ledger_account_s' AS table_name, count(*) - count(COLUMNS('ledger_account$|start'))
    FROM md_ledger_account_s
    UNION ALL BY NAME
    SELECT 'etl_log' AS table_name, count(*) - count(COLUMNS('log_id')) FROM etl_log
    UNION ALL BY NAME
    SELECT 'process_log' AS table_name, count(*) - count(COLUMNS(* EXCLUDE details)) FROM process_log
) UNPIVOT (violations FOR column_names IN (COLUMNS(* EXCLUDE table_name)))
