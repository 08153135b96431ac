-- Runs of high days: each high day belongs to the last one that did not follow another.
-- uses: current_readings, level_gauges
WITH high AS (
    SELECT obs_id, obs_date, water_level, rel_river, danger_level,
        lag(obs_date) OVER (PARTITION BY obs_id ORDER BY obs_date) IS DISTINCT FROM obs_date - 1
            AS begins
    FROM current_readings
    JOIN level_gauges USING (obs_id)
    WHERE water_level >= attn_level
), dated AS (
    SELECT *,
        max(obs_date) FILTER (begins) OVER (PARTITION BY obs_id ORDER BY obs_date) AS start_date
    FROM high
)
SELECT obs_id, start_date,
    max(obs_date) AS end_date,
    count(*) AS day_count,
    rel_river,
    max(water_level) AS peak_level,
    first(obs_date ORDER BY water_level DESC, obs_date) AS peak_date,
    count(*) FILTER (water_level >= danger_level) AS danger_days
FROM dated
GROUP BY ALL
