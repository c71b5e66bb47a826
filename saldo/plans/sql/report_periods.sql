SELECT (report_date - INTERVAL 1 MONTH)::DATE AS from_date, report_date - 1 AS to_date
FROM unnest(['2018-02-01', '2018-03-01', '2018-03-31', '2018-04-01']::DATE[]) AS dates(report_date)
