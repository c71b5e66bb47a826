-- uses: form101, form101_as_written
WITH correct_figures AS (
    SELECT ledger_account, characteristic, measure, corrected::DECIMAL(38, 8) AS corrected
    FROM form101 UNPIVOT (corrected FOR measure IN (COLUMNS('_total$')))
), legacy_figures AS (
    SELECT ledger_account, characteristic, measure, sum(amount) AS legacy, count(*) AS legacy_rows
    FROM form101_as_written UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS('_total$')))
    GROUP BY ALL
)
SELECT ledger_account, characteristic, replace(measure, '_total', '') AS measure, corrected, legacy,
       coalesce(legacy_rows, 0) AS legacy_rows, coalesce(legacy, 0) - coalesce(corrected, 0) AS gap
FROM correct_figures
FULL JOIN legacy_figures USING (ledger_account, characteristic, measure)
