-- Attempts, failures and the sums of the counters per job, task and day.
-- uses: log_fragments
WITH counters AS (
    SELECT log_id,
        CASE
            WHEN fragment LIKE 'ERROR%' THEN 'error'
            WHEN fragment LIKE '% rows %' THEN 'read'
            WHEN fragment LIKE '%.' THEN 'saved'
            ELSE 'loaded'
        END AS kind,
        TRY_CAST(regexp_extract(fragment, ' ([0-9]{1,12})( |$)', 1) AS BIGINT) AS n
    FROM (SELECT log_id, unnest(fragments) AS fragment FROM log_fragments)
)
SELECT dag_id, task_id, ended_at::DATE AS day,
    count(DISTINCT log_id) AS attempts,
    count(DISTINCT run_id) AS runs,
    count(DISTINCT log_id) FILTER (outcome <> 'success') AS failed_attempts,
    count(DISTINCT log_id) FILTER (log_text IS NULL) AS missing_logs,
    coalesce(sum(n) FILTER (kind = 'read'), 0)::BIGINT AS rows_read,
    coalesce(sum(n) FILTER (kind = 'saved'), 0)::BIGINT AS rows_saved,
    coalesce(sum(n) FILTER (kind = 'loaded'), 0)::BIGINT AS rows_loaded,
    count(*) FILTER (kind = 'error') AS error_lines
FROM task_logs
LEFT JOIN counters USING (log_id)
GROUP BY ALL
