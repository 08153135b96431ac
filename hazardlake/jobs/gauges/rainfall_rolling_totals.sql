-- Rainfall over the last 3, 7 and 90 calendar days.
-- uses: current_readings, rain_gauges
SELECT obs_id, obs_date,
    sum(rainfall) OVER (days RANGE INTERVAL 2 DAYS PRECEDING) AS rain_3d,
    sum(rainfall) OVER (days RANGE INTERVAL 6 DAYS PRECEDING) AS rain_7d,
    sum(rainfall) OVER (days RANGE INTERVAL 89 DAYS PRECEDING) AS rain_90d,
    count(rainfall) OVER (days RANGE INTERVAL 89 DAYS PRECEDING) AS days_90d
FROM current_readings
JOIN rain_gauges USING (obs_id)
WINDOW days AS (PARTITION BY obs_id ORDER BY obs_date)
