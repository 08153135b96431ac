-- uses: region_province_rules
SELECT reg_id, arg_min(province, rule_no) AS doname
FROM (SELECT DISTINCT reg_id FROM forecast_regions)
JOIN region_province_rules ON regexp_full_match(reg_id, pattern, 's')
GROUP BY reg_id
