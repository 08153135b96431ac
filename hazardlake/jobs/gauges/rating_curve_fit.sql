-- The least-squares line through the logarithms of level and flow, per gauge.
-- uses: current_readings, level_gauges
SELECT obs_id,
    count(*) AS point_count,
    exp(regr_intercept(ln(flow), ln(water_level))) AS coefficient,
    regr_slope(ln(flow), ln(water_level)) AS exponent,
    CASE WHEN danger_level > 0 THEN coefficient * danger_level ^ exponent END AS danger_flow
FROM current_readings
JOIN level_gauges USING (obs_id)
WHERE water_level > 0 AND flow > 0
GROUP BY obs_id, danger_level
HAVING point_count >= 30 AND count(DISTINCT water_level) > 1 AND count(DISTINCT flow) > 1
