-- Per feed and key: a map with the last value that an accepted file sent for each column.
-- uses: good_values, feed_file_verdicts
SELECT feed, key_date, key_id, map_from_entries(list((column_name, value))) AS sent
FROM (
    SELECT feed, key_date, key_id, column_name,
           last(if(kind = 'clipped', coalesce(value, '')[1:3], value) ORDER BY delivery_no, line_no)
               AS value
    FROM good_values
    JOIN feed_file_verdicts USING (feed, delivery_no)
    WHERE accepted
    GROUP BY ALL
)
GROUP BY ALL
