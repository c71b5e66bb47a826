-- uses: quarter_balances, account_days
SELECT b.on_date + 1 AS on_date, b.account_rk,
       CASE WHEN n.char_type IS NULL THEN if(o.char_type IS NULL, 'not_open', 'dropped')
            WHEN o.ledger_account <> n.ledger_account OR o.char_type <> n.char_type
                THEN 'reclassified' END AS change,
       balance_out_rub, o.ledger_account AS old_ledger_account, n.ledger_account AS new_ledger_account,
       o.char_type AS old_side, n.char_type AS new_side
FROM quarter_balances b
LEFT JOIN account_days o USING (on_date, account_rk)
LEFT JOIN account_days n
    ON n.account_rk = b.account_rk AND n.on_date = b.on_date + 1 AND n.char_type IN ('А', 'П')
WHERE b.on_date < DATE '2018-03-31' AND balance_out_rub <> 0 AND change IS NOT NULL
