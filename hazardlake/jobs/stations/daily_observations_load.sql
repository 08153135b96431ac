-- The lines of all accepted daily observations that have 56 fields and a real date.
-- uses: feed_records
SELECT f[1].text AS tm_id, f[2].text AS stn_id,
    n[3] AS ws_avg, n[4] AS wr_day, n[5] AS wd_max, n[6] AS ws_max, n[7] AS ws_max_tm,
    n[8] AS wd_ins, n[9] AS ws_ins, n[10] AS ws_ins_tm, n[11] AS ta_avg, n[12] AS ta_max,
    n[13] AS ta_max_tm, n[14] AS ta_min, n[15] AS ta_min_tm, n[16] AS td_avg, n[17] AS ts_avg,
    n[18] AS tg_min, n[19] AS hm_avg, n[20] AS hm_min, n[21] AS hm_min_tm, n[22] AS pv_avg,
    n[23] AS ev_s, n[24] AS ev_l, n[25] AS fg_dur, n[26] AS pa_avg, n[27] AS ps_avg,
    n[28] AS ps_max, n[29] AS ps_max_tm, n[30] AS ps_min, n[31] AS ps_min_tm, n[32] AS ca_tot,
    n[33] AS ss_day, n[34] AS ss_dur, n[35] AS ss_cmb, n[36] AS si_day, n[37] AS si_60m_max,
    n[38] AS si_60m_max_tm, n[39] AS rn_day, n[40] AS rn_d99, n[41] AS rn_dur, n[42] AS rn_60m_max,
    n[43] AS rn_60m_max_tm, n[44] AS rn_10m_max, n[45] AS rn_10m_max_tm, n[46] AS rn_pow_max,
    n[47] AS rn_pow_max_tm, n[48] AS sd_new, n[49] AS sd_new_tm, n[50] AS sd_max,
    n[51] AS sd_max_tm, n[52] AS te_05, n[53] AS te_10, n[54] AS te_15, n[55] AS te_30,
    n[56] AS te_50,
    run_at AS data_key, f[1].to_day AS created_at, f[1].to_day AS updated_at
FROM (
    SELECT *, list_transform(f, lambda x: TRY_CAST(x.plain AS DECIMAL(9, 4))) AS n
    FROM feed_records
    WHERE feed = 'daily_obs' AND accepted AND len(f) = 56 AND f[1].to_day IS NOT NULL
)
