-- Postings with decimal amounts. Going through text gives a double's shortest decimal form.
SELECT row_number() OVER (
           ORDER BY oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount
       ) AS posting_id,
       oper_date, credit_account_rk, debet_account_rk,
       if(isfinite(credit_amount), credit_amount::VARCHAR, NULL)::DECIMAL(23, 8) AS credit_amount,
       if(isfinite(debet_amount), debet_amount::VARCHAR, NULL)::DECIMAL(23, 8) AS debet_amount
FROM ft_posting_f
