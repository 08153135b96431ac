-- The least usable candidate of every region, issue, valid time and run.
-- uses: named_short_forecasts, region_province_rules
SELECT reg_id,
    (
        SELECT arg_min(province, rule_no)
        FROM region_province_rules
        WHERE regexp_full_match(reg_id, pattern, 's')
    ) AS doname,
    reg_name, tm_fc, tm_ef, ta, rn_st, wf_pre_cd, wf_info,
    (
        SELECT last(code ORDER BY entry_no)
        FROM region_mappings m
        WHERE sheet = 'iso' AND m.reg_name = f.reg_name AND reg_id <> '11B20702'
    ) AS iso_3166_code,
    data_key, tm_fc AS created_at, tm_fc AS updated_at
FROM named_short_forecasts f
WHERE ta <> -99
QUALIFY row_number() OVER (
    PARTITION BY reg_id, tm_fc, tm_ef, data_key ORDER BY reg_name, ta, rn_st, wf_pre_cd, wf_info
) = 1
