-- uses: exact_postings, refreshed_postings
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
       count(*) FILTER (age = 'old') AS old_copies, count(*) FILTER (age = 'new') AS new_copies
FROM (SELECT *, 'old' AS age FROM exact_postings UNION ALL SELECT *, 'new' FROM refreshed_postings)
WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
GROUP BY ALL
HAVING old_copies <> new_copies
