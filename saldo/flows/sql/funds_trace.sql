-- A breadth-first search over pairs of an account and a day of arrival.
-- uses: counted_legs
WITH RECURSIVE transfers AS (
    SELECT DISTINCT other_account_rk AS payer_rk, account_rk, oper_date
    FROM counted_legs
    WHERE side = 'credit' AND amount_rub >= 100000 AND account_rk <> other_account_rk
), arrivals(account_rk, oper_date, hops) USING KEY (account_rk, oper_date) AS (
    SELECT DISTINCT account_rk, oper_date, 1
    FROM transfers
    WHERE payer_rk NOT IN (SELECT account_rk FROM md_account_d)
    UNION ALL
    SELECT DISTINCT t.account_rk, t.oper_date, a.hops + 1
    FROM arrivals a
    JOIN transfers t ON t.payer_rk = a.account_rk AND t.oper_date >= a.oper_date
    ANTI JOIN recurring.arrivals seen
        ON seen.account_rk = t.account_rk AND seen.oper_date = t.oper_date
)
SELECT account_rk, min(oper_date) AS first_date, min(hops) AS min_hops FROM arrivals GROUP BY ALL
