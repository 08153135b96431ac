-- Gaps, repeats, corrections and late days per gauge.
WITH days AS (
    SELECT obs_id, obs_date,
        count(*) AS deliveries,
        count(DISTINCT list_transform(
            [rainfall, water_level, flow], lambda x: CASE WHEN isfinite(x) THEN x + 0 END
        )) AS versions,
        min(data_key)::DATE > obs_date AS late,
        obs_date - lag(obs_date) OVER (PARTITION BY obs_id ORDER BY obs_date) - 1 AS gap
    FROM gauge_readings
    GROUP BY obs_id, obs_date
)
SELECT obs_id, kind,
    coalesce(sum(deliveries), 0)::BIGINT AS row_count,
    count(obs_date) AS day_count,
    coalesce(max(obs_date) - min(obs_date) + 1 - count(obs_date), 0) AS missing_days,
    coalesce(max(gap), 0) AS longest_gap,
    count(*) FILTER (versions > 1) AS corrected_days,
    count(*) FILTER (late) AS late_days
FROM gauges
FULL JOIN days USING (obs_id)
GROUP BY ALL
