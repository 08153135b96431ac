-- uses: current_readings
SELECT *
FROM current_readings
JOIN (SELECT obs_id, obs_date, min(data_key) AS first_data_key FROM gauge_readings GROUP BY ALL)
    USING (obs_id, obs_date)
