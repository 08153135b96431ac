-- The fresh temperatures of runs that have both inputs, with the weather of that same run.
-- uses: landed_medium_temps, landed_medium_weather, usable_responses
SELECT t.*, w.reg_id AS zone_id, w.wf_sky_cd, w.wf_pre_cd, w.wf_info, w.rn_st
FROM landed_medium_temps t
SEMI JOIN usable_responses r
    ON feed = 'medium_sky' AND r.office_id = t.office_id AND run_at = t.data_key
LEFT JOIN landed_medium_weather w
    ON w.office_id = t.office_id AND w.data_key = t.data_key
    AND w.reg_id[:3] = t.reg_id[:3] AND tm_st = tm_fc AND tm_ed = tm_ef
WHERE tm_fc = t.data_key - INTERVAL 1 HOUR
