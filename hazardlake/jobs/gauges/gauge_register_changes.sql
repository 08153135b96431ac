-- The stored registers against the rebuilt ones, with the days that each change concerns.
-- uses: finite_gauges, rain_gauge_refresh, level_gauge_refresh, current_readings
WITH rebuilt AS (
    SELECT 'rain' AS kind, * FROM rain_gauge_refresh
    UNION ALL BY NAME
    SELECT 'level' AS kind, * FROM level_gauge_refresh
), compared AS (
    SELECT kind, obs_id,
        CASE WHEN o.data_key IS NULL THEN 'added' WHEN n.data_key IS NULL THEN 'dropped' ELSE 'changed'
        END AS change,
        concat_ws(',',
            if(kind = 'rain' AND o.addr IS DISTINCT FROM n.addr, 'addr', NULL),
            if(kind = 'level' AND o.attn_level IS DISTINCT FROM n.attn_level, 'attn_level', NULL),
            if(kind = 'level' AND o.danger_level IS DISTINCT FROM n.danger_level, 'danger_level', NULL),
            if(o.rel_river IS DISTINCT FROM n.rel_river, 'rel_river', NULL),
            if(kind = 'level' AND o.warn_level IS DISTINCT FROM n.warn_level, 'warn_level', NULL)
        ) AS differing,
        [o.danger_level, o.warn_level, o.attn_level] AS old_stages,
        [n.danger_level, n.warn_level, n.attn_level] AS new_stages
    FROM (SELECT * FROM finite_gauges WHERE kind IN ('rain', 'level')) o
    FULL JOIN rebuilt n USING (kind, obs_id)
)
SELECT kind, obs_id, change, if(change = 'changed', differing, NULL) AS changed_fields,
    count(if(kind = 'rain', rainfall, water_level)) AS reading_days,
    count(*) FILTER (
        kind = 'level'
        AND list_position(list_transform(old_stages, lambda x: water_level >= x), true)
            IS DISTINCT FROM
            list_position(list_transform(new_stages, lambda x: water_level >= x), true)
    ) AS regraded_days
FROM compared
LEFT JOIN current_readings USING (obs_id)
WHERE change <> 'changed' OR differing <> ''
GROUP BY ALL
