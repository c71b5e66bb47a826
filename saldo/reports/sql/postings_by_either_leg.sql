SELECT p.*, account_rk, data_actual_date, currency_code,
       CASE WHEN account_rk = credit_account_rk AND account_rk = debet_account_rk THEN 'both'
            WHEN account_rk = credit_account_rk THEN 'credit'
            WHEN account_rk = debet_account_rk THEN 'debit' END AS matched_leg
FROM ft_posting_f p
LEFT JOIN md_account_d ON account_rk IN (credit_account_rk, debet_account_rk)
