-- uses: delivered_lines, delivered_values
SELECT feed, delivery_no, line_no, line_fault AS fault, NULL::VARCHAR AS column_name
FROM delivered_lines
WHERE header_sound AND line_fault IS NOT NULL
UNION ALL
SELECT feed, delivery_no, line_no, arg_min(fault, place), arg_min(column_name, place)
FROM (
    SELECT *, CASE WHEN required AND text IS NULL THEN 'required'
                   WHEN text IS NOT NULL AND value IS NULL THEN 'type'
                   WHEN too_long AND kind = 'text' THEN 'length' END AS fault
    FROM delivered_values
)
WHERE fault IS NOT NULL
GROUP BY ALL
