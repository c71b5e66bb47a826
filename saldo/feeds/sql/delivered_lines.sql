-- uses: delivered_files
WITH decoded AS (
    SELECT feed, delivery_no, line_no, line
    FROM feed_lines
    WHERE line <> '' AND feed IN ('ft_balance_f', 'ft_posting_f', 'md_account_d')
    UNION ALL
    SELECT feed, delivery_no, line_no, try(decode(line))
    FROM lookup_feed_lines
    WHERE octet_length(line) > 0 AND feed IN ('md_exchange_rate_d', 'md_ledger_account_s')
    UNION ALL
    -- The characters of Windows-1252 for the bytes 128 to 159; `?` stands where it has none.
    SELECT feed, delivery_no, line_no,
           if(list_has_any(codes, [129, 141, 143, 144, 157]), NULL, array_to_string(
               [if(c BETWEEN 128 AND 159, '€?‚ƒ„…†‡ˆ‰Š‹Œ?Ž??‘’“”•–—˜™š›œ?žŸ'[c - 127], chr(c))
                FOR c IN codes], ''))
    FROM (
        SELECT *, [('0x' || pair)::INT FOR pair IN regexp_extract_all(hex(line), '..')] AS codes
        FROM lookup_feed_lines
    )
    WHERE octet_length(line) > 0 AND feed = 'md_currency_d'
)
SELECT *, regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^";]*);', 1) AS fields,
       CASE WHEN line IS NULL THEN 'encoding'
            WHEN array_to_string(fields, ';') <> line OR len(fields) > len(names) THEN 'shape'
       END AS line_fault
FROM decoded
JOIN delivered_files USING (feed, delivery_no)
