-- The rain and river readings of all accepted responses that name their gauge and day.
-- uses: feed_records
SELECT feed, f[1].whole AS obs_id, f[2].to_day::DATE AS obs_date,
    CASE WHEN feed = 'rain_readings' THEN TRY_CAST(f[3].text AS DOUBLE) END AS rainfall,
    CASE WHEN feed = 'level_readings' THEN f[3].plain::DOUBLE END AS water_level,
    f[4].plain::DOUBLE AS flow,
    run_at AS data_key, response_id, pos
FROM feed_records
WHERE feed IN ('rain_readings', 'level_readings') AND accepted
    AND obs_id IS NOT NULL AND obs_date IS NOT NULL
