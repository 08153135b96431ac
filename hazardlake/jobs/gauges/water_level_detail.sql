-- The severity of every level x against the thresholds a, w and d.
-- uses: current_readings, level_gauges
SELECT obs_date, obs_id, obs_name, rel_river, lat, lon, x AS water_level,
    CASE
        WHEN x <= a THEN 0.2 * x / nullif(a, 0)
        WHEN x <= w THEN 0.2 + 0.3 * (x - a) / nullif(w - a, 0)
        WHEN x <= d THEN 0.5 + 0.3 * (x - w) / nullif(d - w, 0)
        ELSE 0.8 + 0.2 * (x - d) / nullif(d, 0)
    END AS level_ratio
FROM (SELECT obs_id, obs_date, water_level AS x FROM current_readings)
JOIN (SELECT *, attn_level AS a, warn_level AS w, danger_level AS d FROM level_gauges) USING (obs_id)
WHERE x + a + w + d IS NOT NULL
