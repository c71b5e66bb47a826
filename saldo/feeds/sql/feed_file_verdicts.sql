-- uses: delivered_files, delivered_lines, feed_bad_lines
SELECT feed, delivery_no, f.header_sound, count(l.line_no) AS line_count,
       if(f.header_sound, count(fault), NULL) AS bad_lines,
       min(l.line_no) FILTER (fault IS NOT NULL) AS first_bad_line_no,
       f.header_sound AND count(fault) = 0 AS accepted
FROM delivered_files f
LEFT JOIN delivered_lines l USING (feed, delivery_no)
LEFT JOIN feed_bad_lines USING (feed, delivery_no, line_no)
GROUP BY feed, delivery_no, f.header_sound
