SELECT on_date, account_rk, currency_rk,
       if(isfinite(balance_out), balance_out::VARCHAR, NULL)::DECIMAL(23, 8) AS balance_out
FROM ft_balance_f
