-- uses: form101_several_periods
SELECT * FROM form101_several_periods WHERE to_date = DATE '2018-01-31'
