-- The hazards of 14 August 2024 per province.
-- uses: province_codes, current_warnings_mart, fire_risk_index_load, emergency_message_archive
-- uses: rainfall_day_over_day
-- taking: rain_gauge_refresh as rain_gauges
-- taking: rainfall_readings_upsert as current_readings
SELECT region_name AS province, code AS iso_code,
    (
        SELECT count(DISTINCT [reg_id, wrn_id])
        FROM current_warnings_mart
        WHERE reg_up_ko = region_name
    ) AS warning_count,
    (
        SELECT max(maxi)
        FROM fire_risk_index_load
        WHERE doname = region_name AND analdate::DATE = DATE '2024-08-14'
    ) AS max_fire_index,
    (
        SELECT max(today)
        FROM rainfall_day_over_day
        WHERE sido = region_name AND obs_date = DATE '2024-08-14'
    ) AS max_rainfall,
    (
        SELECT count(DISTINCT [office_id, sn])
        FROM emergency_message_archive
        WHERE split_part(area, ' ', 1) = region_name
            AND copy_kind = 'dated' AND day = DATE '2024-08-14' AND sn IS NOT NULL
    ) AS message_count
FROM province_codes
WHERE sheet = 'iso' AND region_name IS NOT NULL
