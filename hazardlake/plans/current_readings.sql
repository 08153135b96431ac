-- The last delivery of each gauge and day, with NaN and infinity as null.
SELECT obs_id, obs_date,
    CASE WHEN isfinite(rainfall) THEN rainfall END AS rainfall,
    CASE WHEN isfinite(water_level) THEN water_level END AS water_level,
    CASE WHEN isfinite(flow) THEN flow END AS flow,
    data_key
FROM gauge_readings
QUALIFY row_number() OVER (PARTITION BY obs_id, obs_date ORDER BY data_key DESC) = 1
