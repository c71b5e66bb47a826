-- uses: account_sheets, report_periods
WITH chart AS (
    SELECT to_date, ledger_account::VARCHAR AS ledger_account, chapter, section_number,
           ledger1_account
    FROM report_periods
    JOIN md_ledger_account_s ON start_date <= to_date AND coalesce(end_date, from_date) >= from_date
    QUALIFY start_date = max(start_date) OVER (PARTITION BY to_date, ledger_account)
)
SELECT from_date, to_date, chapter, section_number, ledger1_account, ledger_account,
       char_type AS characteristic,
       sum(s.balance_in_rub * is_ruble::INT)::DECIMAL(23, 8) AS balance_in_rub,
       sum(s.balance_in_rub * (NOT is_ruble)::INT)::DECIMAL(23, 8) AS balance_in_val,
       sum(s.balance_in_rub)::DECIMAL(23, 8) AS balance_in_total,
       sum(s.turn_deb_rub * is_ruble::INT)::DECIMAL(23, 8) AS turn_deb_rub,
       sum(s.turn_deb_rub * (NOT is_ruble)::INT)::DECIMAL(23, 8) AS turn_deb_val,
       sum(s.turn_deb_rub)::DECIMAL(23, 8) AS turn_deb_total,
       sum(s.turn_cre_rub * is_ruble::INT)::DECIMAL(23, 8) AS turn_cre_rub,
       sum(s.turn_cre_rub * (NOT is_ruble)::INT)::DECIMAL(23, 8) AS turn_cre_val,
       sum(s.turn_cre_rub)::DECIMAL(23, 8) AS turn_cre_total,
       sum(s.balance_out_rub * is_ruble::INT)::DECIMAL(23, 8) AS balance_out_rub,
       sum(s.balance_out_rub * (NOT is_ruble)::INT)::DECIMAL(23, 8) AS balance_out_val,
       sum(s.balance_out_rub)::DECIMAL(23, 8) AS balance_out_total
FROM account_sheets s
LEFT JOIN chart USING (to_date, ledger_account)
GROUP BY ALL
