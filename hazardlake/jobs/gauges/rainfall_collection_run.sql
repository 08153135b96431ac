-- The regional rainfall of 14 August 2024, over the rebuilt register and the upserted readings.
-- uses: rainfall_local_summary, rainfall_day_over_day
-- taking: rain_gauge_refresh as rain_gauges
-- taking: rainfall_readings_upsert as current_readings
SELECT obs_date, rel_river, sido, iso_code, today, yesterday, diff
FROM rainfall_day_over_day
JOIN rainfall_local_summary USING (obs_date, rel_river, sido)
WHERE obs_date = DATE '2024-08-14'
