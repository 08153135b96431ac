-- All complete loads of 5 to 11 August, of any year.
SELECT DISTINCT stn_ko, tm_id, ta_avg, ta_min, ta_max,
    if(ws_max = -9, 0, ws_max)::DECIMAL(9, 4) AS ws_max,
    nullif(hm_min, -9) AS hm_min,
    if(rn_day = -9, 0, rn_day)::DECIMAL(9, 4) AS rn_day,
    if(sd_max = -9, 0, sd_max)::DECIMAL(9, 4) AS sd_max,
    stn_id, o.data_key
FROM daily_observations o
LEFT JOIN weather_stations USING (stn_id)
WHERE tm_id[5:8] IN ('0805', '0806', '0807', '0808', '0809', '0810', '0811')
    AND -99 NOT IN (ta_avg, ta_min, ta_max)
