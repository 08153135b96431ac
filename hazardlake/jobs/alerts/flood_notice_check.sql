-- The first record of each dated notice, beside its gauge's stored or landed level on the day of issue.
-- uses: feed_records, level_gauges, water_level_readings_upsert
WITH notices AS (
    SELECT f[1].raw AS notice_no, f[2].raw AS sttnm, f[3].raw AS ancdt, f[5].raw AS kind,
        f[9].plain::DOUBLE AS reported_level,
        f[2].whole AS obs_id,
        f[3].to_minute::DATE AS issue_day
    FROM feed_records
    WHERE feed = 'flood_notices' AND accepted AND ancdt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY notice_no, sttnm, ancdt ORDER BY run_at, response_id, pos
    ) = 1
)
SELECT notice_no, sttnm, ancdt, n.kind, reported_level, water_level,
    least(attn_level, warn_level, danger_level) AS lowest_threshold,
    CASE
        WHEN g.obs_id IS NULL THEN 'unknown_gauge'
        WHEN lowest_threshold IS NULL THEN 'no_threshold'
        WHEN water_level IS NULL THEN 'no_reading'
        WHEN water_level >= lowest_threshold THEN 'confirmed'
        ELSE 'unconfirmed'
    END AS finding
FROM notices n
LEFT JOIN level_gauges g ON g.obs_id = n.obs_id
LEFT JOIN water_level_readings_upsert r ON r.obs_id = n.obs_id AND obs_date = issue_day
