-- The distinct forecasts of the regular issues, named and labelled.
-- uses: temps_with_weather, medium_region_names
SELECT DISTINCT reg_name, tm_fc, tm_ef, min_ta, max_ta,
    coalesce(
        MAP {'WB01': '맑음', 'WB02': '구름조금', 'WB03': '구름많음', 'WB04': '흐림'}[wf_sky_cd],
        '정보없음'
    ) AS wf_sky_cd,
    coalesce(
        MAP {
            'WB00': '강수없음', 'WB09': '비', 'WB10': '소나기', 'WB11': '비/눈', 'WB12': '눈',
            'WB13': '눈/비'
        }[wf_pre_cd],
        '정보없음'
    ) AS wf_pre_cd,
    coalesce(wf_info, '정보없음') AS wf_info,
    rn_st, reg_id AS wc_reg_id, zone_id AS wl_reg_id,
    t.data_key, tm_fc AS created_at, tm_fc AS updated_at
FROM temps_with_weather t
LEFT JOIN medium_region_names USING (reg_id)
WHERE tm_fc::TIME IN ('06:00', '18:00')
