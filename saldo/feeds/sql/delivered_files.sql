-- uses: feed_columns
SELECT feed, delivery_no, string_split(lower(header), ';') AS names,
       list_has_all(allowed, names) AND list_has_all(names, needed)
           AND list_unique(names) = len(names) AS header_sound
FROM feed_files
JOIN (
    SELECT feed, list(column_name) AS allowed, list(column_name) FILTER (required) AS needed
    FROM feed_columns GROUP BY ALL
) USING (feed)
