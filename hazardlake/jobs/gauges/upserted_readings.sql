-- The stored readings of each kind of gauge after its feed's month-to-date records were upserted.
-- uses: landed_readings, current_readings
WITH deliveries AS (
    SELECT * FROM landed_readings
    WHERE obs_date BETWEEN date_trunc('month', data_key) AND data_key
    UNION ALL BY NAME
    SELECT kind || '_readings' AS feed, r.* FROM current_readings r JOIN gauges USING (obs_id)
)
SELECT * EXCLUDE (response_id, pos),
    obs_date::TIMESTAMP AS created_at,
    if(data_key::DATE = obs_date, data_key, created_at) AS updated_at
FROM deliveries
QUALIFY row_number() OVER (
    PARTITION BY feed, obs_id, obs_date ORDER BY data_key DESC, response_id DESC NULLS LAST, pos DESC
) = 1
