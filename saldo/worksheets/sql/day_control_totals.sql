-- uses: exact_postings
SELECT 'Journal of ' || oper_date AS caption, oper_date, count(*) AS postings,
       coalesce(sum(COLUMNS('amount')), 0)::DECIMAL(23, 8)
FROM exact_postings
GROUP BY ALL
