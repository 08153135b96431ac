-- Each episode with three days' rain at the nearest rain gauge within 30 km.
-- uses: high_water_episodes, gauge_distances, current_readings
WITH nearest AS (
    SELECT obs_id, other_id AS rain_obs_id, round(km, 3) AS distance_km
    FROM gauge_distances
    WHERE other_kind = 'rain' AND distance_km <= 30
    QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY distance_km, other_id) = 1
)
SELECT e.obs_id, start_date, peak_level, rain_obs_id, distance_km, sum(r.rainfall) AS rain_3d
FROM high_water_episodes e
LEFT JOIN nearest USING (obs_id)
LEFT JOIN current_readings r
    ON r.obs_id = rain_obs_id AND r.obs_date BETWEEN start_date - 2 AND start_date
GROUP BY ALL
