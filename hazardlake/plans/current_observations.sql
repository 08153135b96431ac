-- The last load of each station and day.
SELECT *
FROM daily_observations
QUALIFY row_number() OVER (PARTITION BY stn_id, tm_id ORDER BY data_key DESC) = 1
