-- The rain gauge register from the newest lists and the gauges' details.
-- uses: feed_records
WITH sides AS (
    SELECT feed, run_at, f, f[1].whole AS obs_id
    FROM feed_records
    WHERE feed = 'rain_gauges' AND latest_of_office
        OR feed = 'rain_gauge_detail' AND accepted AND pos = 1
    QUALIFY row_number() OVER (
        PARTITION BY feed, obs_id ORDER BY run_at DESC, response_id DESC, pos DESC
    ) = 1
)
SELECT obs_id,
    nullif(l.f[2].text, 'NULL') AS obs_name,
    nullif(d.f[2].text, 'NULL') AS rel_river,
    l.f[4].degrees AS lat,
    l.f[5].degrees AS lon,
    nullif(l.f[3].text, 'NULL') AS gov_agency,
    d.f[3].dashed_day::DATE AS opened_at,
    d.f[4].to_day AS first_at,
    d.f[5].to_day AS last_at,
    nullif(l.f[6].text, 'NULL') AS addr,
    nullif(l.f[7].text, 'NULL') AS etc_addr,
    l.run_at::DATE::TIMESTAMP AS data_key,
    first_at AS created_at,
    last_at AS updated_at
FROM sides l
JOIN sides d USING (obs_id)
WHERE l.feed = 'rain_gauges' AND d.feed = 'rain_gauge_detail' AND first_at IS NOT NULL
