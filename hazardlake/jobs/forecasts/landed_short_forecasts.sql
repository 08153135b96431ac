-- The readable lines of all accepted short-range forecasts, with their run.
-- uses: feed_records
SELECT office_id, run_at,
    f[1].text AS reg_id, f[2].to_minute AS tm_fc, f[3].to_minute AS tm_ef, f[4].text AS mode_key,
    TRY_CAST(f[5].whole AS INT) AS step_no,
    f[10].text AS wind_from, f[11].text AS wind_trend, f[12].text AS wind_to,
    TRY_CAST(f[13].whole AS INT) AS ta, TRY_CAST(f[14].whole AS INT) AS rn_st,
    f[15].text AS wf_sky_cd, f[16].text AS wf_pre_cd, f[17].text AS wf_info,
    date_trunc('hour', run_at - INTERVAL 1 HOUR) AS data_key,
    tm_fc AS created_at, tm_fc AS updated_at
FROM feed_records
WHERE feed = 'short_forecast' AND accepted
    AND len(f) = 17 AND reg_id IS NOT NULL AND tm_fc IS NOT NULL AND tm_ef IS NOT NULL
