-- What each accepted poll brought: notices, alerts, archived notices and archive outputs.
-- uses: usable_responses, polled_flood_notices
WITH records AS (
    SELECT response_id, pos,
        (ancdt[:8], regexp_replace(ancnm, '[ /]', '_', 'g')) AS output,
        ancdt IS NOT NULL AND row_number() OVER (
            PARTITION BY notice_no, sttnm, ancdt ORDER BY run_at, response_id, pos
        ) = 1 AS alerts,
        ancdt || ancnm IS NOT NULL AND row_number() OVER (
            PARTITION BY notice_no, sttnm ORDER BY run_at, response_id, pos
        ) = 1 AS archived
    FROM polled_flood_notices
    WHERE accepted
)
SELECT response_id, office_id, run_at,
    count(pos) AS notice_count,
    count(*) FILTER (alerts) AS alert_count,
    count(*) FILTER (archived) AS archived_count,
    count(DISTINCT output) FILTER (archived) AS output_count
FROM usable_responses
LEFT JOIN records USING (response_id)
WHERE feed = 'flood_notices' AND accepted
GROUP BY ALL
