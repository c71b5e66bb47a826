-- uses: report_periods, quarter_balances, all_turnovers
WITH chosen AS (
    SELECT *, left(account_number, 5) AS ledger_account, currency_code IN ('810', '643') AS is_ruble
    FROM report_periods
    JOIN md_account_d ON data_actual_date <= to_date AND data_actual_end_date >= from_date
    QUALIFY data_actual_date = max(data_actual_date) OVER (PARTITION BY to_date, account_rk)
), moved AS (
    SELECT to_date, account_rk, count(*) AS days, sum(COLUMNS('_amount'))
    FROM report_periods
    JOIN all_turnovers ON on_date BETWEEN from_date AND to_date
    GROUP BY ALL
)
SELECT c.*, coalesce(days, 0) AS turnover_days,
       coalesce(opening.balance_out, 0) AS balance_in,
       coalesce(debet_amount, 0)::DECIMAL(23, 8) AS turn_deb,
       coalesce(credit_amount, 0)::DECIMAL(23, 8) AS turn_cre,
       coalesce(closing.balance_out, 0) AS balance_out,
       coalesce(opening.balance_out_rub, 0) AS balance_in_rub,
       coalesce(debet_amount_rub, 0)::DECIMAL(23, 8) AS turn_deb_rub,
       coalesce(credit_amount_rub, 0)::DECIMAL(23, 8) AS turn_cre_rub,
       coalesce(closing.balance_out_rub, 0) AS balance_out_rub
FROM chosen c
LEFT JOIN moved USING (to_date, account_rk)
LEFT JOIN quarter_balances opening
    ON opening.account_rk = c.account_rk AND opening.on_date + 1 = c.from_date
LEFT JOIN quarter_balances closing
    ON closing.account_rk = c.account_rk AND closing.on_date = c.to_date
