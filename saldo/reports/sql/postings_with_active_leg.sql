-- uses: account_days
SELECT *
FROM ft_posting_f
WHERE EXISTS (FROM account_days WHERE on_date = oper_date AND account_rk = credit_account_rk)
   OR EXISTS (FROM account_days WHERE on_date = oper_date AND account_rk = debet_account_rk)
