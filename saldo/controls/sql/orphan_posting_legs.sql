-- uses: all_legs, counted_legs
WITH versions AS (
    SELECT account_rk, list(data_actual_date) AS starts, list(data_actual_end_date) AS ends
    FROM md_account_d GROUP BY ALL
)
SELECT account_rk,
       CASE WHEN starts IS NULL THEN 'unknown' WHEN oper_date < list_min(starts) THEN 'not_yet_open'
            WHEN oper_date > list_max(ends) THEN 'closed' ELSE 'gap' END AS reason,
       count(*) AS legs, min(oper_date) AS first_date, max(oper_date) AS last_date,
       coalesce(sum(amount) FILTER (side = 'credit'), 0)::DECIMAL(23, 8) AS credit_amount,
       coalesce(sum(amount) FILTER (side = 'debit'), 0)::DECIMAL(23, 8) AS debet_amount
FROM all_legs
ANTI JOIN counted_legs USING (posting_id, side)
LEFT JOIN versions USING (account_rk)
GROUP BY ALL
