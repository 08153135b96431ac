-- Both providers' newest morning forecast per compared region and day.
-- uses: provider_forecast_load, medium_forecast_mart
WITH offers AS (
    SELECT 'WeatherAPI' AS div_nm, reg_id, forecast_date AS tm_ef,
        min_temp_c AS min_ta, max_temp_c AS max_ta,
        total_precip_mm::VARCHAR::DECIMAL(18, 2)::VARCHAR AS wf_pre_cd,
        condition_text AS wf_info, data_key AS issued_at
    FROM provider_forecast_load
    WHERE data_key::TIME = '07:00' AND length(forecast_date) = 8
        AND try_strptime(forecast_date, '%Y%m%d')::DATE - data_key::DATE BETWEEN 2 AND 10
    UNION ALL
    SELECT '기상청', wc_reg_id, strftime(tm_ef, '%Y%m%d'), min_ta, max_ta, wf_pre_cd, wf_info, tm_fc
    FROM medium_forecast_mart
    WHERE tm_fc::TIME = '06:00' AND tm_ef IS NOT NULL
)
SELECT *
FROM offers
SEMI JOIN provider_forecast_load USING (reg_id)
QUALIFY row_number() OVER (
    PARTITION BY div_nm, reg_id, tm_ef ORDER BY issued_at DESC, min_ta, max_ta, wf_pre_cd, wf_info
) = 1
