-- The readable lines of all accepted medium-range weather, repaired, with their office.
-- uses: feed_records
SELECT office_id,
    f[1].text AS reg_id, f[2].to_minute AS tm_st, f[3].to_minute AS tm_ed,
    f[4].text AS mode_key, f[5].text AS stn_id, f[6].text AS cnt_cd,
    f[7].text AS wf_sky_cd, f[8].text AS wf_pre_cd,
    if(fused, words[1], f[9].text) AS conf_lv,
    if(fused, words[2], f[10].text) AS wf_info,
    TRY_CAST(f[if(fused, 10, 11)].whole AS INT) AS rn_st,
    run_at AS data_key, tm_st AS created_at, tm_st AS updated_at
FROM (
    SELECT *, contains(f[9].text, '없음') AS fused, regexp_extract_all(f[9].text, '[^ ]+') AS words
    FROM feed_records
    WHERE feed = 'medium_sky' AND accepted AND len(f) >= 9
)
WHERE tm_st IS NOT NULL AND tm_ed IS NOT NULL
