-- The newest forecast with a temperature per region and valid time.
SELECT reg_id, tm_ef, tm_fc, ta, rn_st, wf_pre_cd, wf_info, data_key
FROM short_forecasts
WHERE ta <> -99
QUALIFY row_number() OVER (
    PARTITION BY reg_id, tm_ef
    ORDER BY tm_fc DESC, data_key DESC, ta DESC,
        rn_st DESC NULLS LAST, wf_pre_cd DESC NULLS LAST, wf_info DESC NULLS LAST
) = 1
