-- uses: counted_legs
SELECT account_rk, count(*) FILTER (side = 'credit') AS credit_legs,
       count(*) FILTER (side = 'debit') AS debet_legs,
       coalesce(sum(abs(amount_rub)) FILTER (side = 'credit'), 0)::DECIMAL(23, 8) AS credit_rub,
       coalesce(sum(abs(amount_rub)) FILTER (side = 'debit'), 0)::DECIMAL(23, 8) AS debet_rub,
       count(DISTINCT other_account_rk) AS counterparties
FROM counted_legs
GROUP BY ALL
