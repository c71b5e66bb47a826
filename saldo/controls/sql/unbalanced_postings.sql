-- uses: counted_legs
SELECT c.oper_date, c.account_rk AS credit_account_rk, d.account_rk AS debet_account_rk,
       c.amount_rub AS credit_rub, d.amount_rub AS debet_rub,
       (debet_rub - credit_rub)::DECIMAL(23, 8) AS difference_rub,
       CASE WHEN difference_rub IS NULL THEN 'missing_amount'
            WHEN c.currency_rk = d.currency_rk AND c.amount <> d.amount THEN 'same_currency'
            WHEN c.currency_rk <> d.currency_rk AND abs(difference_rub) > 1 THEN 'cross_currency'
       END AS fault
FROM counted_legs c
JOIN counted_legs d USING (posting_id)
WHERE c.side = 'credit' AND d.side = 'debit' AND fault IS NOT NULL
