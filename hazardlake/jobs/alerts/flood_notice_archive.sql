-- The first sighting of each notice, if it can be filed.
-- uses: polled_flood_notices
SELECT * EXCLUDE (run_at, response_id, pos, accepted, message),
    ancdt[:8] AS issue_day,
    regexp_replace(ancnm, '[ /]', '_', 'g') AS issuer_file
FROM polled_flood_notices
WHERE accepted
QUALIFY row_number() OVER (PARTITION BY notice_no, sttnm ORDER BY run_at, response_id, pos) = 1
    AND ancdt IS NOT NULL AND ancnm IS NOT NULL
