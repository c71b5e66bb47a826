-- uses: counted_legs
SELECT d.ledger_account, on_date, coalesce(sum(amount_rub), 0)::DECIMAL(23, 8) AS actual_rub
FROM (
    SELECT DISTINCT ledger_account, DATE '2018-03-01' + unnest(range(31))::INT AS on_date
    FROM counted_legs
    WHERE side = 'debit' AND oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-02-28'
) d
LEFT JOIN counted_legs l ON l.ledger_account = d.ledger_account AND oper_date = on_date AND side = 'debit'
GROUP BY ALL
