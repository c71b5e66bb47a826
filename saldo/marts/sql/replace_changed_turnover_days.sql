-- uses: loaded_postings, posting_refresh_diff
SELECT *, on_date IN (SELECT oper_date FROM posting_refresh_diff) AS recomputed
FROM (WITH ft_posting_f AS (FROM loaded_postings) FROM ({turnover_backfill}))
