WITH chart AS (
    SELECT ledger_account::VARCHAR AS code, first(characteristic ORDER BY start_date DESC) AS side
    FROM md_ledger_account_s
    WHERE start_date <= DATE '2018-01-31' AND coalesce(end_date >= DATE '2018-01-01', true)
    GROUP BY ALL
), listed AS (
    SELECT currency_rk, first(currency_code ORDER BY data_actual_date DESC) AS code
    FROM md_currency_d
    WHERE data_actual_date <= DATE '2018-01-31'
      AND coalesce(data_actual_end_date >= DATE '2018-01-01', true)
    GROUP BY ALL
), checked AS (
    SELECT account_rk, data_actual_date,
           NOT regexp_full_match(account_number, '[0-9]{20}') AS bad_number,
           char_type NOT IN ('А', 'П') AS unknown_side,
           chart.code IS NULL AS no_chart_row,
           char_type || '/' || side IN ('А/П', 'П/А') AS side_mismatch,
           listed.currency_rk IS NULL AS no_currency_row,
           listed.code NOT IN ('', currency_code) AS code_mismatch
    FROM md_account_d a
    LEFT JOIN chart ON chart.code = left(account_number, 5)
    LEFT JOIN listed ON listed.currency_rk = a.currency_rk
    WHERE data_actual_date <= DATE '2018-01-31' AND data_actual_end_date >= DATE '2018-01-01'
)
SELECT account_rk, data_actual_date, fault
FROM checked UNPIVOT (applies FOR fault IN (COLUMNS(* EXCLUDE (account_rk, data_actual_date))))
WHERE applies
