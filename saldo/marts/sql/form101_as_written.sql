-- uses: opening_balance_as_written, turnover_as_written, account_days
WITH RECURSIVE opening AS (
    SELECT account_rk, balance_out_rub AS brought_in
    FROM opening_balance_as_written
    WHERE source_date = on_date
), rolled AS (
    SELECT DISTINCT DATE '2017-12-31' AS on_date, account_rk, brought_in AS carried
    FROM md_account_d LEFT JOIN opening USING (account_rk)
    UNION ALL
    SELECT y.on_date + 1, y.account_rk,
           coalesce(carried, 0) + CASE char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 END
               * (coalesce(debet_amount_rub, 0) - coalesce(credit_amount_rub, 0))
    FROM rolled y
    LEFT JOIN account_days a ON a.account_rk = y.account_rk AND a.on_date = y.on_date + 1
    LEFT JOIN turnover_as_written t ON t.account_rk = y.account_rk AND t.on_date = y.on_date + 1
    WHERE y.on_date < DATE '2018-01-31'
), combinations AS (
    SELECT chapter, account_number[1:5] AS ledger_account, char_type,
           currency_code IN ('810', '643') AS is_ruble, brought_in, carried,
           coalesce(debet_amount_rub, 0) AS debited, coalesce(credit_amount_rub, 0) AS credited
    FROM md_account_d
    LEFT JOIN opening USING (account_rk)
    LEFT JOIN (FROM rolled WHERE on_date = DATE '2018-01-31') USING (account_rk)
    LEFT JOIN turnover_as_written USING (account_rk)
    LEFT JOIN md_ledger_account_s chart ON (chart.ledger_account::VARCHAR)[1] = account_number[1]
    WHERE data_actual_date <= DATE '2018-01-31' AND data_actual_end_date >= DATE '2018-01-01'
)
SELECT DATE '2018-01-01' AS from_date, DATE '2018-01-31' AS to_date, chapter, ledger_account,
       char_type AS characteristic,
       sum(if(is_ruble, brought_in, 0)) AS balance_in_rub,
       sum(if(is_ruble, 0, brought_in)) AS balance_in_val,
       sum(brought_in) AS balance_in_total,
       sum(if(is_ruble, debited, 0)) AS turn_deb_rub,
       sum(if(is_ruble, 0, debited)) AS turn_deb_val,
       sum(debited) AS turn_deb_total,
       sum(if(is_ruble, credited, 0)) AS turn_cre_rub,
       sum(if(is_ruble, 0, credited)) AS turn_cre_val,
       sum(credited) AS turn_cre_total,
       sum(if(is_ruble, carried, 0)) AS balance_out_rub,
       sum(if(is_ruble, 0, carried)) AS balance_out_val,
       sum(carried) AS balance_out_total
FROM combinations
GROUP BY ALL
