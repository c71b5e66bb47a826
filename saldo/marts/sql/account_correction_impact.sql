-- uses: form101, loaded_accounts
SELECT ledger_account, characteristic, replace(measure, '_total', '') AS measure,
       coalesce(o.amount, 0) AS old_total, coalesce(n.amount, 0) AS new_total
FROM (FROM form101 UNPIVOT (amount FOR measure IN (COLUMNS('_total$')))) o
FULL JOIN (
    FROM (WITH md_account_d AS (FROM loaded_accounts) FROM ({form101}))
    UNPIVOT (amount FOR measure IN (COLUMNS('_total$')))
) n USING (ledger_account, characteristic, measure)
WHERE old_total <> new_total
