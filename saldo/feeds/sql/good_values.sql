-- The values of good lines, each with its line's primary key.
-- uses: delivered_values, feed_bad_lines
SELECT *,
       (max(value) FILTER (column_name IN ('on_date', 'data_actual_date', 'start_date'))
           OVER line)::DATE AS key_date,
       (arg_min(value, place) FILTER (required AND kind LIKE '%int') OVER line)::BIGINT AS key_id
FROM delivered_values
ANTI JOIN feed_bad_lines USING (feed, delivery_no, line_no)
WINDOW line AS (PARTITION BY feed, delivery_no, line_no)
