-- One alert per dated notice, from the first record to arrive.
-- uses: polled_flood_notices
SELECT notice_no, sttnm, ancdt, response_id, message
FROM polled_flood_notices
WHERE ancdt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY notice_no, sttnm, ancdt ORDER BY response_id, pos) = 1
