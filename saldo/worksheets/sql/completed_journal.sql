-- uses: exact_journal
SELECT * REPLACE (coalesce(credit_amount, debet_amount, 0) AS credit_amount,
                  coalesce(debet_amount, credit_amount, 0) AS debet_amount)
FROM exact_journal
