-- One row per well-formed line and named column. `value` is the parsed value, as text.
-- uses: delivered_lines, feed_columns
WITH texts AS (
    SELECT feed, delivery_no, line_no, c.* EXCLUDE (feed),
           fields[list_position(names, column_name)] AS field,
           nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '') AS text,
           trim(text, ' ') AS bare
    FROM delivered_lines
    JOIN feed_columns c USING (feed)
    WHERE header_sound AND line_fault IS NULL AND list_contains(names, column_name)
), candidates AS (
    SELECT *,
           CASE feed
               WHEN 'ft_balance_f' THEN array_to_string(list_reverse(string_split(bare, '.')), '/')
               WHEN 'ft_posting_f' THEN array_to_string(list_reverse(string_split(bare, '-')), '/')
               ELSE replace(bare, '-', '/')
           END AS year_first,
           if(regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), bare, NULL) AS number,
           try_cast(number AS DECIMAL(38, 18)) AS exact
    FROM texts
)
SELECT feed, delivery_no, line_no, place, column_name, kind, required, text,
       CASE
           WHEN kind IN ('text', 'clipped') THEN text
           WHEN kind = 'date' AND regexp_full_match(year_first, '\d{4}/\d\d?/\d\d?')
               AND bare NOT LIKE '%/%' AND year_first NOT LIKE '0000%'
               THEN try_cast(year_first AS DATE)::VARCHAR
           WHEN kind = 'double' AND isfinite(try_cast(number AS DOUBLE))
               THEN (number::DOUBLE + 0)::VARCHAR
           WHEN kind = 'bigint' AND exact % 1 = 0 THEN try_cast(exact AS BIGINT)::VARCHAR
           WHEN kind = 'int' AND exact % 1 = 0 THEN try_cast(exact AS INT)::VARCHAR
       END AS value,
       coalesce(length(text) > max_length, false) AS too_long
FROM candidates
