SELECT * FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
