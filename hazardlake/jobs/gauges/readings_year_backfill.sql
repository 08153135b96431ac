-- The readings of 2023 and 2024 after a backfill on 14 August 2024.
-- uses: landed_readings, current_readings
SELECT obs_id, obs_date, rainfall, water_level, flow, data_key, response_id IS NOT NULL AS reloaded
FROM (SELECT * FROM landed_readings UNION ALL BY NAME SELECT * FROM current_readings)
WHERE obs_date BETWEEN DATE '2023-01-01' AND DATE '2024-07-31'
QUALIFY row_number() OVER (
    PARTITION BY obs_id, obs_date ORDER BY data_key DESC, response_id DESC NULLS LAST, pos DESC
) = 1
