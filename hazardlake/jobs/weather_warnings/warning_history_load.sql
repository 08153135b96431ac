-- The bulletins of each day's latest fetch, nine hours later and labelled.
-- uses: feed_records
SELECT f[2].to_minute + INTERVAL 9 HOURS AS tm_ef,
    f[4].whole AS stn_id,
    f[5].text AS reg_id,
    coalesce(
        MAP {
            'W': '강풍', 'R': '호우', 'C': '한파', 'D': '건조', 'O': '해일', 'N': '지진해일',
            'V': '풍랑', 'T': '태풍', 'S': '대설', 'Y': '황사', 'H': '폭염', 'F': '안개'
        }[f[6].text],
        f[6].text
    ) AS wrn_id,
    if(regexp_full_match(f[7].text, '[1-3](\.0)?'), ['예비', '주의보', '경보'][f[7].whole], f[7].text)
        AS wrn_lvl,
    if(regexp_full_match(f[8].text, '[1-7](\.0)?'),
        ['발표', '대치', '해제', '대치해제(자동)', '연장', '변경', '변경해제'][f[8].whole], f[8].text)
        AS wrn_cmd,
    TRY_CAST(f[9].whole AS INT) AS wrn_grd,
    TRY_CAST(f[10].whole AS INT) AS cnt,
    TRY_CAST(f[11].whole AS INT) AS rpt,
    run_at AS data_key,
    f[1].to_minute + INTERVAL 9 HOURS AS created_at,
    f[3].to_minute + INTERVAL 9 HOURS AS updated_at
FROM feed_records
WHERE feed = 'warning_log' AND latest_of_subject AND len(f) = 11
    AND tm_ef IS NOT NULL AND created_at IS NOT NULL AND updated_at IS NOT NULL
