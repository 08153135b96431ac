-- All complete loads of the newest run's calendar day, stored or landed, under the merged names.
-- uses: feed_records, weather_stations_merge, daily_observations_load
WITH loads AS (
    SELECT * FROM daily_observations
    UNION ALL BY NAME
    SELECT f[1].text AS tm_id, f[2].text AS stn_id, run_at AS data_key,
        TRY_CAST(f[6].plain AS DECIMAL(9, 4)) AS ws_max,
        TRY_CAST(f[11].plain AS DECIMAL(9, 4)) AS ta_avg,
        TRY_CAST(f[12].plain AS DECIMAL(9, 4)) AS ta_max,
        TRY_CAST(f[14].plain AS DECIMAL(9, 4)) AS ta_min,
        TRY_CAST(f[20].plain AS DECIMAL(9, 4)) AS hm_min,
        TRY_CAST(f[39].plain AS DECIMAL(9, 4)) AS rn_day,
        TRY_CAST(f[50].plain AS DECIMAL(9, 4)) AS sd_max
    FROM feed_records
    WHERE feed = 'daily_obs' AND accepted AND len(f) = 56 AND f[1].to_day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stn_id, tm_id, run_at ORDER BY response_id DESC, pos DESC
    ) = 1
)
SELECT DISTINCT stn_ko, tm_id, ta_avg, ta_min, ta_max,
    if(ws_max = -9, 0, ws_max)::DECIMAL(9, 4) AS ws_max,
    nullif(hm_min, -9) AS hm_min,
    if(rn_day = -9, 0, rn_day)::DECIMAL(9, 4) AS rn_day,
    if(sd_max = -9, 0, sd_max)::DECIMAL(9, 4) AS sd_max,
    stn_id, loads.data_key
FROM loads
LEFT JOIN weather_stations_merge USING (stn_id)
WHERE tm_id[5:8] = (SELECT strftime(max(data_key), '%m%d') FROM daily_observations_load)
    AND -99 NOT IN (ta_avg, ta_min, ta_max)
