-- uses: exact_postings
SELECT * EXCLUDE (posting_id)
FROM (
    SELECT p.*, min(m.oper_date) AS reversal_date, count(*) AS mirrors
    FROM exact_postings p
    JOIN exact_postings m
        ON m.credit_account_rk = p.debet_account_rk AND m.credit_amount = p.debet_amount
       AND m.debet_account_rk = p.credit_account_rk AND m.debet_amount = p.credit_amount
       AND m.oper_date - p.oper_date BETWEEN 0 AND 7
    WHERE p.credit_account_rk <> p.debet_account_rk AND p.credit_amount > 0 AND p.debet_amount > 0
    GROUP BY ALL
)
