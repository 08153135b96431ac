-- The current observations whose tm_id is a real day.
-- uses: current_observations
SELECT *, try_strptime(tm_id, '%Y%m%d')::DATE AS obs_date
FROM current_observations
WHERE regexp_full_match(tm_id, '\d{8}') AND obs_date IS NOT NULL
