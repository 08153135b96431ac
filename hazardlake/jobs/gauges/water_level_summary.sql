-- River gauges at or above each stage, per day and basin.
-- uses: current_readings, level_gauges
SELECT obs_date, rel_river,
    count(*) FILTER (
        water_level >= attn_level OR water_level >= warn_level OR water_level >= danger_level
    ) AS attn_count,
    count(*) FILTER (water_level >= warn_level OR water_level >= danger_level) AS warn_count,
    count(*) FILTER (water_level >= danger_level) AS danger_count
FROM current_readings
JOIN level_gauges USING (obs_id)
GROUP BY ALL
HAVING attn_count > 0
