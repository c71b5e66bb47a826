-- uses: exact_postings, counted_legs
SELECT date_trunc('month', p.oper_date)::DATE AS month, d.ledger_account AS debet_ledger_account,
       c.ledger_account AS credit_ledger_account, count(*) AS postings,
       coalesce(sum(d.amount_rub), 0)::DECIMAL(23, 8) AS debet_amount_rub,
       coalesce(sum(c.amount_rub), 0)::DECIMAL(23, 8) AS credit_amount_rub
FROM exact_postings p
LEFT JOIN (FROM counted_legs WHERE side = 'debit') d USING (posting_id)
LEFT JOIN (FROM counted_legs WHERE side = 'credit') c USING (posting_id)
GROUP BY ALL
