-- Each rain gauge's days without a value, estimated from all gauges within 30 km.
-- uses: rain_gauges, current_readings, gauge_distances
WITH measured AS (
    SELECT obs_id, obs_date, rainfall FROM current_readings JOIN rain_gauges USING (obs_id)
), gaps AS (
    SELECT obs_id,
        unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM measured
    GROUP BY obs_id
    EXCEPT
    SELECT obs_id, obs_date FROM measured WHERE rainfall IS NOT NULL
), donors AS (
    SELECT g.obs_id, g.obs_date, rainfall, 1 / greatest(round(km, 3), 0.1) ^ 2 AS weight
    FROM gaps g
    JOIN gauge_distances d ON d.obs_id = g.obs_id AND round(km, 3) <= 30
    JOIN measured m ON m.obs_id = other_id AND m.obs_date = g.obs_date AND rainfall IS NOT NULL
)
SELECT obs_id, obs_date, count(rainfall) AS donor_count,
    sum(weight * rainfall) / sum(weight) AS estimated_rainfall
FROM gaps
LEFT JOIN donors USING (obs_id, obs_date)
GROUP BY ALL
