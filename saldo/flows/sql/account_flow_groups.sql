-- Every account takes the lowest label among its neighbours, until no label changes.
-- uses: all_legs
WITH RECURSIVE links AS (
    SELECT DISTINCT account_rk, other_account_rk FROM all_legs
), labels(account_rk, group_rk) USING KEY (account_rk) AS (
    SELECT DISTINCT account_rk, account_rk FROM links
    UNION ALL
    SELECT other_account_rk, min(changed.group_rk)
    FROM labels changed
    JOIN links USING (account_rk)
    JOIN recurring.labels so_far ON so_far.account_rk = other_account_rk
    WHERE changed.group_rk < so_far.group_rk
    GROUP BY other_account_rk
)
SELECT *, count(*) OVER (PARTITION BY group_rk) AS group_size FROM labels
