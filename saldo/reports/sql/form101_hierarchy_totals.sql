-- uses: charted_lines
SELECT level, characteristic, if(depth > 1, l.chapter, NULL) AS chapter,
       if(depth > 2, l.section_number, NULL) AS section_number,
       if(depth > 3, l.ledger1_account, NULL) AS ledger1_account, sum(COLUMNS('_total$'))
FROM (
    SELECT *, unnest(['all', 'chapter', 'section', 'ledger1']) AS level, unnest([1, 2, 3, 4]) AS depth
    FROM charted_lines
    WHERE to_date = DATE '2018-01-31'
) l
GROUP BY ALL
