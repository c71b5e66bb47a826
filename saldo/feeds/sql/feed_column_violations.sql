-- uses: delivered_files, feed_columns, delivered_values
SELECT feed, delivery_no, column_name, c.required, count(line_no) AS checked,
       count(line_no) - count(text) AS nulls, count(text) - count(value) AS unreadable,
       count(*) FILTER (v.too_long) AS too_long
FROM delivered_files
JOIN feed_columns c USING (feed)
LEFT JOIN delivered_values v USING (feed, delivery_no, column_name)
WHERE header_sound AND list_contains(names, column_name)
GROUP BY ALL
