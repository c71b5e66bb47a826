-- uses: delivered_postings, feed_file_verdicts
WITH newest AS (
    SELECT max(delivery_no) FROM feed_file_verdicts WHERE accepted AND feed = 'ft_posting_f'
)
SELECT * EXCLUDE (delivery_no, accepted) FROM delivered_postings WHERE delivery_no = (FROM newest)
UNION ALL
SELECT * FROM ft_posting_f WHERE (FROM newest) IS NULL
