WITH runs AS (
    SELECT *, CASE WHEN status IN ('success', 'SUCCESS') THEN 'success'
                   WHEN status IN ('failure', 'FAILED') THEN 'failure'
                   ELSE 'unfinished' END AS outcome
    FROM etl_log
    WHERE dag_id IS NOT NULL AND task_id IS NOT NULL AND start_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dag_id, task_id, start_time ORDER BY outcome = 'unfinished', log_id DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY dag_id, task_id ORDER BY start_time) AS run_no FROM runs
)
SELECT dag_id, task_id, start_time, outcome,
       if(outcome = 'unfinished', NULL, records_processed) AS records_processed,
       if(outcome = 'unfinished', NULL, (epoch_us(end_time) - epoch_us(start_time)) / 1e6) AS seconds,
       run_no - 1 - coalesce(max(run_no) FILTER (outcome = 'success') OVER earlier, 0)
           AS failures_before
FROM numbered
WINDOW earlier AS (
    PARTITION BY dag_id, task_id ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
