-- The newest run's forecasts for towns on the 'iso' sheet.
SELECT reg_id, region_name, reg_name, code AS iso_3166_code, tm_fc, tm_ef, ta, rn_st, wf_pre_cd,
    wf_info, data_key
FROM (
    SELECT * FROM forecast_regions WHERE horizon = 'short' QUALIFY data_key = max(data_key) OVER ()
)
JOIN short_forecasts USING (reg_id, data_key)
JOIN region_mappings USING (reg_name)
WHERE sheet = 'iso' AND ta IS DISTINCT FROM -99
