-- The second provider's daily forecasts, flattened.
-- uses: feed_records
SELECT subject AS reg_id,
    nullif(replace(f[1].text, '-', ''), '') AS forecast_date,
    TRY_CAST(f[2].text AS DOUBLE) AS max_temp_c,
    TRY_CAST(f[3].text AS DOUBLE) AS min_temp_c,
    TRY_CAST(f[4].text AS DOUBLE) AS avg_temp_c,
    TRY_CAST(f[5].text AS DOUBLE) AS max_wind_kph,
    TRY_CAST(f[6].text AS DOUBLE) AS total_precip_mm,
    TRY_CAST(f[7].text AS DOUBLE) AS avg_humidity,
    f[8].text AS condition_text,
    run_at AS data_key, run_at AS created_at, run_at AS updated_at
FROM feed_records
WHERE feed = 'provider_forecast' AND accepted
