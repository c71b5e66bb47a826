-- uses: loaded_postings
WITH ft_posting_f AS (FROM loaded_postings) FROM ({exact_postings})
