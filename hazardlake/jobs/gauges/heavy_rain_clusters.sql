-- Storm areas: every wet gauge is labelled with the least gauge that it can reach.
-- uses: current_readings, gauge_distances
WITH RECURSIVE wet AS (
    SELECT obs_id, obs_date, rainfall
    FROM current_readings
    JOIN gauges USING (obs_id)
    WHERE kind = 'rain' AND rainfall >= 80 AND abs(lat) <= 90 AND abs(lon) <= 180
), links AS MATERIALIZED (
    SELECT a.obs_date, a.obs_id, other_id
    FROM wet a
    JOIN gauge_distances USING (obs_id)
    JOIN wet b ON b.obs_id = other_id AND b.obs_date = a.obs_date
    WHERE km <= 15
), reached (obs_date, origin, obs_id) AS (
    SELECT obs_date, obs_id, obs_id FROM wet
    UNION
    SELECT obs_date, origin, other_id FROM reached JOIN links USING (obs_date, obs_id)
)
SELECT obs_date, cluster_id,
    count(*) AS gauge_count, max(rainfall) AS max_rainfall, avg(rainfall) AS avg_rainfall
FROM (SELECT obs_date, obs_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)
JOIN wet USING (obs_date, obs_id)
GROUP BY ALL
