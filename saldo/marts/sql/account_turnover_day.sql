-- uses: all_turnovers
SELECT * FROM all_turnovers WHERE on_date = DATE '2018-01-31'
