-- The polls whose run is later than that of every poll of their office that arrived before them.
-- uses: polled_warnings
SELECT *
FROM polled_warnings p
ANTI JOIN (SELECT DISTINCT office_id, run_at, response_id FROM polled_warnings) earlier
    ON earlier.office_id = p.office_id
    AND earlier.response_id < p.response_id AND earlier.run_at >= p.run_at
