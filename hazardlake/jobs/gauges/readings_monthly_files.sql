-- The control figures of the monthly files, taken from the readings before export.
-- uses: current_readings
SELECT if(kind = 'rain', 'rainfall_data', 'water_level_data') AS table_name,
    strftime(obs_date, '%Y%m') AS month,
    count(*) AS row_count,
    count(DISTINCT obs_id) AS gauge_count,
    count(*) - count(value) AS null_count,
    min(value) AS min_value,
    max(value) AS max_value,
    max(obs_date) AS last_date
FROM (
    SELECT obs_id, obs_date, kind, if(kind = 'rain', rainfall, water_level) AS value
    FROM current_readings
    JOIN gauges USING (obs_id)
    WHERE kind IN ('rain', 'level')
)
GROUP BY ALL
