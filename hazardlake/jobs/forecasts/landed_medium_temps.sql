-- The readable lines of all accepted medium-range temperatures, with their office.
-- uses: feed_records
SELECT office_id,
    f[1].text AS reg_id, f[2].to_minute AS tm_fc, f[3].to_minute AS tm_ef,
    f[4].text AS mode_key, f[5].text AS stn_id, f[6].text AS cnt_cd,
    TRY_CAST(f[7].whole AS INT) AS min_ta, TRY_CAST(f[8].whole AS INT) AS max_ta,
    TRY_CAST(f[9].whole AS INT) AS min_l_ta, TRY_CAST(f[10].whole AS INT) AS min_h_ta,
    TRY_CAST(f[11].whole AS INT) AS max_l_ta, TRY_CAST(f[12].whole AS INT) AS max_h_ta,
    run_at AS data_key, tm_fc AS created_at, tm_fc AS updated_at
FROM feed_records
WHERE feed = 'medium_temp' AND accepted AND tm_fc IS NOT NULL AND (len(f) < 3 OR tm_ef IS NOT NULL)
