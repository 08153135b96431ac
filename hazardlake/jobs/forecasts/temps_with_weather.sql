-- Stored temperatures with each weather row of their zone, issue and valid time, if any.
SELECT t.*, w.reg_id AS zone_id, w.wf_sky_cd, w.wf_pre_cd, w.wf_info, w.rn_st
FROM medium_temps t
LEFT JOIN medium_weather w ON w.reg_id[:3] = t.reg_id[:3] AND tm_st = tm_fc AND tm_ed = tm_ef
