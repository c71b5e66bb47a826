-- uses: exact_postings, exact_rates, calendar
WITH day_rates AS (
    SELECT on_date AS oper_date, first(rate ORDER BY rate_start DESC, currency_rk) AS rate
    FROM calendar
    JOIN exact_rates ON on_date BETWEEN rate_start AND coalesce(rate_end, on_date)
    GROUP BY ALL
), ambiguous AS (
    SELECT account_rk FROM md_account_d GROUP BY ALL HAVING count(*) > 1
), repeats AS (
    SELECT p.*,
           if(c.currency_code = cause.currency_code, coalesce(rate, 1), 1) AS credit_factor,
           if(d.currency_code = cause.currency_code, coalesce(rate, 1), 1) AS debet_factor
    FROM (
        SELECT *, unnest(list_distinct([credit_account_rk, debet_account_rk])) AS cause_rk
        FROM exact_postings
    ) p
    JOIN md_account_d cause ON cause.account_rk = cause_rk
    LEFT JOIN md_account_d c ON c.account_rk = credit_account_rk
    LEFT JOIN md_account_d d ON d.account_rk = debet_account_rk
    LEFT JOIN day_rates USING (oper_date)
    WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
      AND credit_account_rk NOT IN (FROM ambiguous)
      AND debet_account_rk NOT IN (FROM ambiguous)
      AND (oper_date BETWEEN c.data_actual_date AND c.data_actual_end_date
           OR oper_date BETWEEN d.data_actual_date AND d.data_actual_end_date)
)
SELECT oper_date AS on_date, credit_account_rk AS account_rk,
       sum(r.credit_amount)::DECIMAL(23, 8) AS credit_amount,
       round(sum(r.credit_amount * credit_factor), 8)::DECIMAL(23, 8) AS credit_amount_rub,
       sum(r.debet_amount)::DECIMAL(23, 8) AS debet_amount,
       round(sum(r.debet_amount * debet_factor), 8)::DECIMAL(23, 8) AS debet_amount_rub
FROM repeats r
GROUP BY ALL
