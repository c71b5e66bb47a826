-- uses: delivered_values
SELECT feed, delivery_no, value::DATE AS day, count(*) AS line_count
FROM delivered_values
WHERE column_name IN ('on_date', 'oper_date')
GROUP BY ALL
