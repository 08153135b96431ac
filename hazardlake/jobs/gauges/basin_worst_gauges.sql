-- The three highest monthly peaks of severity per basin.
-- uses: water_level_detail
SELECT rel_river, month,
    row_number() OVER (PARTITION BY rel_river, month ORDER BY peak_ratio DESC, obs_id)::INT AS place,
    obs_id, obs_name, peak_ratio
FROM (
    SELECT rel_river, date_trunc('month', obs_date)::DATE AS month, obs_id, obs_name,
        round(max(level_ratio), 9) AS peak_ratio
    FROM water_level_detail
    WHERE level_ratio IS NOT NULL AND rel_river IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 3
