-- uses: balance_backfill, quarter_balances, account_days, all_turnovers
SELECT b.on_date, ledger_account, char_type AS characteristic, count(*) AS accounts,
       coalesce(sum(y.balance_out_rub), 0)::DECIMAL(23, 8) AS balance_in,
       coalesce(sum(debet_amount_rub), 0)::DECIMAL(23, 8) AS turn_deb,
       coalesce(sum(credit_amount_rub), 0)::DECIMAL(23, 8) AS turn_cre,
       coalesce(sum(b.balance_out_rub), 0)::DECIMAL(23, 8) AS balance_out
FROM balance_backfill b
JOIN account_days USING (on_date, account_rk)
LEFT JOIN all_turnovers USING (on_date, account_rk)
LEFT JOIN quarter_balances y ON y.account_rk = b.account_rk AND y.on_date + 1 = b.on_date
GROUP BY ALL
