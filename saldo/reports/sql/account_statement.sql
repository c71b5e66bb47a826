-- uses: counted_legs, quarter_balances
WITH entries AS (
    SELECT *, row_number() OVER (
                  PARTITION BY account_rk
                  ORDER BY oper_date, side, other_account_rk, amount NULLS FIRST) AS entry_no,
           coalesce(amount, 0) * if(side = 'debit', 1, -1)
               * CASE char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 END AS movement
    FROM counted_legs
    WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
)
SELECT e.account_rk, entry_no, oper_date, side, other_account_rk, amount,
       (coalesce(balance_out, 0)
        + sum(movement) OVER (PARTITION BY e.account_rk, oper_date ORDER BY entry_no)
       )::DECIMAL(23, 8) AS balance_after
FROM entries e
LEFT JOIN quarter_balances b ON b.account_rk = e.account_rk AND b.on_date + 1 = oper_date
