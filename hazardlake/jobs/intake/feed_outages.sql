-- Failed runs, grouped by the next run of their feed and office that was accepted.
-- uses: response_validation
WITH runs AS (
    SELECT feed, office_id, run_at,
        bool_or(verdict = 'accepted') AS usable,
        arg_max(verdict, response_id) AS fault
    FROM response_validation
    GROUP BY ALL
), failed AS (
    SELECT *, (
        SELECT min(run_at) FROM runs later
        WHERE usable AND feed = r.feed AND office_id = r.office_id AND run_at > r.run_at
    ) AS recovered_at
    FROM runs r
    WHERE NOT usable
)
SELECT feed, office_id, min(run_at) AS started_at, recovered_at, count(*) AS failed_runs,
    arg_max(fault, run_at) AS last_fault
FROM failed
GROUP BY ALL
