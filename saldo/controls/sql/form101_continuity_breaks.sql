-- uses: form101_several_periods
SELECT month, ledger_account, characteristic, coalesce(c.balance_out_total, 0) AS closed_with,
       coalesce(o.balance_in_total, 0) AS opened_with
FROM (SELECT *, to_date + 1 AS month FROM form101_several_periods) c
FULL JOIN (SELECT *, from_date AS month FROM form101_several_periods) o
    USING (month, ledger_account, characteristic)
WHERE month IN (DATE '2018-02-01', DATE '2018-03-01') AND closed_with <> opened_with
