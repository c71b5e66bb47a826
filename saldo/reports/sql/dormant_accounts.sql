-- uses: account_days, all_legs
SELECT *, (DATE '2018-03-31' - last_posting_date)::INT AS idle_days
FROM (
    SELECT account_rk, account_number,
           (SELECT min(data_actual_date) FROM md_account_d v WHERE v.account_rk = a.account_rk)
               AS opened_on,
           (SELECT max(oper_date) FROM all_legs l
            WHERE l.account_rk = a.account_rk AND oper_date < DATE '2018-01-31') AS last_posting_date
    FROM account_days a
    WHERE on_date = DATE '2018-03-31' AND account_rk NOT IN (
        SELECT account_rk FROM all_legs
        WHERE oper_date BETWEEN DATE '2018-01-31' AND DATE '2018-03-31')
)
