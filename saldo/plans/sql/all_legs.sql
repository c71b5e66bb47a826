-- uses: exact_postings
SELECT posting_id, oper_date, 'credit' AS side, credit_account_rk AS account_rk,
       debet_account_rk AS other_account_rk, credit_amount AS amount
FROM exact_postings
UNION ALL
SELECT posting_id, oper_date, 'debit', debet_account_rk, credit_account_rk, debet_amount
FROM exact_postings
