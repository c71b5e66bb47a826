WITH answers AS (SELECT account_rk, list(currency_code) AS codes FROM md_account_d GROUP BY ALL)
SELECT p.*, if(len(c.codes) = 1, c.codes[1], NULL) AS credit_currency_code,
       if(len(d.codes) = 1, d.codes[1], NULL) AS debet_currency_code,
       coalesce(len(c.codes) > 1 OR len(d.codes) > 1, false) AS ambiguous
FROM ft_posting_f p
LEFT JOIN answers c ON c.account_rk = credit_account_rk
LEFT JOIN answers d ON d.account_rk = debet_account_rk
