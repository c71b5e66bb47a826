-- uses: calendar, exact_rates
SELECT on_date, currency_rk, rate_start, rate
FROM calendar
JOIN exact_rates ON on_date BETWEEN rate_start AND coalesce(rate_end, on_date)
QUALIFY row_number() OVER (PARTITION BY on_date, currency_rk ORDER BY rate_start DESC) = 1
