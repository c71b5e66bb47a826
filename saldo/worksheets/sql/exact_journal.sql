-- uses: exact_postings
SELECT * EXCLUDE (posting_id) FROM exact_postings
