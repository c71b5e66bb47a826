-- uses: form101
SELECT (SELECT string_agg(column_name, ',') FROM (DESCRIBE FROM form101)) AS header,
       array_to_string(
           [if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"',
               coalesce(field, ''))
            FOR field IN fields],
           ','
       ) AS record
FROM (SELECT [*COLUMNS(*)] AS fields FROM (SELECT COLUMNS(*)::VARCHAR FROM form101))
