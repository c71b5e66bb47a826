-- uses: calendar, turnover_backfill, balance_backfill, form101
WITH steps AS (
    SELECT 'fill_account_turnover_f' AS process_name, on_date, count(account_rk) AS stored_rows
    FROM calendar LEFT JOIN turnover_backfill USING (on_date)
    WHERE date_trunc('month', on_date) = DATE '2018-01-01'
    GROUP BY ALL
    UNION ALL
    SELECT 'fill_account_balance_f', on_date, count(account_rk)
    FROM calendar LEFT JOIN balance_backfill USING (on_date)
    WHERE date_trunc('month', on_date) = DATE '2018-01-01'
    GROUP BY ALL
    UNION ALL
    SELECT 'fill_f101_round_f', DATE '2018-02-01', count(*) FROM form101
)
SELECT s.process_name, on_date,
       2 + count(*) FILTER (status = 'START') AS starts,
       2 + count(*) FILTER (status = 'END') AS ends,
       stored_rows
FROM steps s
LEFT JOIN process_log l ON l.process_name = s.process_name AND right(details, 10) = on_date::VARCHAR
GROUP BY ALL
