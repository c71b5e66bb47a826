SELECT currency_rk, data_actual_date AS rate_start, data_actual_end_date AS rate_end,
       if(isfinite(reduced_cource), reduced_cource::VARCHAR, NULL)::DECIMAL(23, 8) AS rate
FROM md_exchange_rate_d
