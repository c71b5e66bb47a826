SELECT * FROM ft_posting_f WHERE oper_date = DATE '2018-01-31'
