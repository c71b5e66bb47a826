WITH versions AS (
    SELECT account_rk, data_actual_date AS starts, data_actual_end_date AS ends,
           (SELECT max(e.data_actual_end_date) FROM md_account_d e
            WHERE e.account_rk = v.account_rk AND e.data_actual_date < v.data_actual_date
              AND e.data_actual_date <= e.data_actual_end_date) AS reach
    FROM md_account_d v
)
SELECT account_rk, starts AS data_actual_date, 'inverted' AS fault, starts AS from_date,
       ends AS to_date
FROM versions WHERE ends < starts
UNION ALL
SELECT account_rk, starts, 'overlap', starts, least(ends, reach)
FROM versions WHERE starts <= ends AND starts <= reach
UNION ALL
SELECT account_rk, starts, 'gap', reach + 1, starts - 1
FROM versions WHERE starts <= ends AND starts > reach + 1
