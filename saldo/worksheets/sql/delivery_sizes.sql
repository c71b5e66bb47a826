-- uses: delivered_lines
SELECT feed, delivery_no, count(*) AS line_count FROM delivered_lines GROUP BY ALL
