-- uses: exact_postings
SELECT *, (credit_amount * (copies - 1))::DECIMAL(23, 8) AS excess_credit,
       (debet_amount * (copies - 1))::DECIMAL(23, 8) AS excess_debet
FROM (SELECT * EXCLUDE (posting_id), count(*) AS copies FROM exact_postings GROUP BY ALL)
WHERE copies > 1
