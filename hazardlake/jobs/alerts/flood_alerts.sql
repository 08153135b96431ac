-- One alert per dated notice, from its first record by run.
-- uses: polled_flood_notices
SELECT notice_no, sttnm, ancdt, run_at AS sent_at, message
FROM polled_flood_notices
WHERE accepted AND ancdt IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY notice_no, sttnm, ancdt ORDER BY run_at, response_id, pos
) = 1
