-- uses: period_account_versions
SELECT * FROM period_account_versions
QUALIFY data_actual_date = max(data_actual_date) OVER (PARTITION BY account_rk)
