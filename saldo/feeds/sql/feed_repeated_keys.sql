-- uses: good_values
SELECT feed, delivery_no, key_date, key_id, count(DISTINCT line_no) AS line_count,
       min(line_no) AS first_line_no, max(line_no) AS winning_line_no,
       count(DISTINCT (column_name, value)) > count(DISTINCT column_name) AS conflicting
FROM good_values
WHERE feed <> 'ft_posting_f'
GROUP BY ALL
HAVING line_count > 1
