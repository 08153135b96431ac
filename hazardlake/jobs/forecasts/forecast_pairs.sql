-- Each medium-range maximum beside what every station of its region observed.
-- uses: current_observations
SELECT f.*, stn_id, ta_max AS observed_max,
    (valid_day - tm_fc::DATE)::INT AS lead_days,
    (forecast_max - ta_max)::DOUBLE AS error
FROM (
    SELECT reg_id, tm_fc, tm_ef::DATE AS valid_day, max(max_ta) AS forecast_max
    FROM medium_temps
    GROUP BY ALL
) f
JOIN weather_stations ON fct_id = reg_id
JOIN current_observations USING (stn_id)
WHERE tm_id = strftime(valid_day, '%Y%m%d') AND ta_max <> -99 AND forecast_max IS NOT NULL
