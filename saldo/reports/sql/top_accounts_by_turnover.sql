-- uses: counted_legs
SELECT month, ledger_account,
       row_number() OVER (peers ORDER BY turnover_rub DESC, account_rk)::INT AS place,
       account_rk, turnover_rub,
       turnover_rub::VARCHAR::DOUBLE / nullif(sum(turnover_rub) OVER peers, 0)::VARCHAR::DOUBLE AS share
FROM (
    SELECT date_trunc('month', oper_date)::DATE AS month, ledger_account, account_rk,
           coalesce(sum(amount_rub), 0)::DECIMAL(23, 8) AS turnover_rub
    FROM counted_legs
    GROUP BY ALL
)
WINDOW peers AS (PARTITION BY month, ledger_account)
QUALIFY place <= 10
