-- The river gauge register from the newest lists and the gauges' details.
-- uses: feed_records
WITH sides AS (
    SELECT feed, run_at, f, f[1].whole AS obs_id
    FROM feed_records
    WHERE feed = 'level_gauges' AND latest_of_office
        OR feed = 'level_gauge_detail' AND accepted AND pos = 1
    QUALIFY row_number() OVER (
        PARTITION BY feed, obs_id ORDER BY run_at DESC, response_id DESC, pos DESC
    ) = 1
)
SELECT obs_id,
    nullif(l.f[2].text, 'NULL') AS obs_name,
    nullif(d.f[6].text, 'NULL') AS river,
    nullif(d.f[2].text, 'NULL') AS rel_river,
    l.f[4].degrees AS lat,
    l.f[5].degrees AS lon,
    nullif(l.f[3].text, 'NULL') AS gov_agency,
    d.f[3].dashed_day::DATE AS opened_at,
    d.f[4].to_hour AS first_at,
    d.f[5].to_hour AS last_at,
    l.f[6].plain::DOUBLE AS attn_level,
    l.f[7].plain::DOUBLE AS warn_level,
    l.f[8].plain::DOUBLE AS danger_level,
    l.run_at AS data_key,
    first_at AS created_at,
    if(epoch(l.run_at) - epoch(last_at) >= 0 AND epoch(l.run_at) - epoch(last_at) < 3600,
        l.run_at, last_at) AS updated_at
FROM sides l
JOIN sides d USING (obs_id)
WHERE l.feed = 'level_gauges' AND d.feed = 'level_gauge_detail'
    AND attn_level + warn_level + danger_level IS NOT NULL
    AND rel_river IS NOT NULL AND first_at IS NOT NULL
