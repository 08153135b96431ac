-- The summary and its peak severity, over the rebuilt register and the upserted readings.
-- uses: water_level_summary, water_level_detail
-- taking: level_gauge_refresh as level_gauges
-- taking: water_level_readings_upsert as current_readings
SELECT s.*, max(d.level_ratio) AS max_ratio
FROM water_level_summary s
LEFT JOIN water_level_detail d
    ON d.obs_date = s.obs_date AND d.rel_river IS NOT DISTINCT FROM s.rel_river
GROUP BY ALL
