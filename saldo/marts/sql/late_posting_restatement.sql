-- uses: loaded_postings, balance_backfill
SELECT on_date, account_rk, o.balance_out AS old_balance_out, n.balance_out AS new_balance_out,
       o.balance_out_rub AS old_balance_out_rub, n.balance_out_rub AS new_balance_out_rub
FROM balance_backfill o
JOIN (WITH ft_posting_f AS (FROM loaded_postings) FROM ({balance_backfill})) n
    USING (on_date, account_rk)
WHERE o.balance_out <> n.balance_out OR o.balance_out_rub <> n.balance_out_rub
