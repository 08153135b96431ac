-- The two set differences between each snapshot and its office's previous one.
-- uses: compared_polls
WITH successors AS (
    SELECT *, lead(run_at) OVER (PARTITION BY office_id ORDER BY run_at) AS next_run
    FROM (SELECT DISTINCT office_id, run_at FROM compared_polls)
), listed AS (
    SELECT office_id, run_at, warning FROM compared_polls
), listed_before AS (
    SELECT office_id, next_run AS run_at, warning
    FROM compared_polls
    JOIN successors USING (office_id, run_at)
    WHERE next_run IS NOT NULL
)
SELECT office_id, run_at, 'issued' AS change, warning.* FROM (FROM listed EXCEPT FROM listed_before)
UNION ALL
SELECT office_id, run_at, 'lifted', warning.* FROM (FROM listed_before EXCEPT FROM listed)
