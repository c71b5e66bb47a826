-- uses: all_turnovers
WITH moved AS (
    SELECT on_date, account_rk, (credit_amount_rub + debet_amount_rub)::DECIMAL(23, 8) AS turnover_rub
    FROM all_turnovers
), compared AS (
    SELECT t.*, count(*) AS history_days, sum(h.turnover_rub)::DECIMAL(23, 8) AS history_rub
    FROM moved t
    JOIN moved h ON h.account_rk = t.account_rk AND t.on_date - h.on_date BETWEEN 1 AND 30
    GROUP BY ALL
)
SELECT *, (turnover_rub * history_days)::VARCHAR::DOUBLE / history_rub::VARCHAR::DOUBLE AS ratio
FROM compared
WHERE history_days >= 5 AND history_rub > 0 AND turnover_rub * history_days > 10 * history_rub
