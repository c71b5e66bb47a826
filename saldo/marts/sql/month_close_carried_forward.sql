-- uses: form101_several_periods
SELECT * FROM form101_several_periods
WHERE day(from_date) = 1
QUALIFY coalesce(max(length(chapter)) OVER (PARTITION BY from_date), 0) <= 1
