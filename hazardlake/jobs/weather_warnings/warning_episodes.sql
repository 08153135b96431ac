-- An episode opens at a start whose previous start or lift is not a start, and runs to the next lift.
WITH moments AS (
    SELECT reg_id, wrn_id, tm_ef,
        CASE
            WHEN bool_or(wrn_cmd IN ('해제', '대치해제(자동)', '변경해제')) THEN 'lift'
            WHEN bool_or(wrn_cmd = '발표') THEN 'start'
        END AS kind,
        max(list_position(['예비', '주의보', '경보'], wrn_lvl)) AS level
    FROM warning_history
    WHERE reg_id IS NOT NULL AND wrn_id IS NOT NULL AND tm_ef IS NOT NULL
    GROUP BY reg_id, wrn_id, tm_ef
), spans AS (
    SELECT reg_id, wrn_id, tm_ef AS started_at,
        min(tm_ef) FILTER (kind = 'lift')
            OVER (line ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ended_at
    FROM moments
    WHERE kind IS NOT NULL
    WINDOW line AS (PARTITION BY reg_id, wrn_id ORDER BY tm_ef)
    QUALIFY kind = 'start' AND lag(kind) OVER line IS DISTINCT FROM 'start'
)
SELECT reg_id, wrn_id, started_at, ended_at,
    date_sub('minute', started_at, ended_at) AS minutes,
    ['예비', '주의보', '경보'][max(level)] AS top_level
FROM spans
JOIN moments USING (reg_id, wrn_id)
WHERE tm_ef BETWEEN started_at AND coalesce(ended_at, tm_ef)
GROUP BY reg_id, wrn_id, started_at, ended_at
