-- uses: feed_columns
WITH lengths AS (
    FROM (
        SELECT 'md_account_d' AS feed, length(COLUMNS('number|type|code')) FROM md_account_d
        UNION ALL BY NAME
        SELECT 'md_currency_d' AS feed, length(COLUMNS('code')) FROM md_currency_d
        UNION ALL BY NAME
        SELECT 'md_exchange_rate_d' AS feed, length(COLUMNS('code')) FROM md_exchange_rate_d
        UNION ALL BY NAME
        SELECT 'md_ledger_account_s' AS feed, length(COLUMNS('^cha|name')) FROM md_ledger_account_s
    ) UNPIVOT (characters FOR column_name IN (COLUMNS(* EXCLUDE feed)))
)
SELECT feed AS table_name, column_name AS column_names,
       count(*) FILTER (characters > max_length) AS violations
FROM feed_columns
LEFT JOIN lengths USING (feed, column_name)
WHERE max_length IS NOT NULL
GROUP BY ALL
