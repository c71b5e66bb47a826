SELECT account_rk, data_actual_date, data_actual_date - 1 AS takes_over_from,
       data_actual_end_date + 1 AS hands_over_on
FROM md_account_d
