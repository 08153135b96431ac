-- Stored forecasts with each name that their run's list gives the region.
SELECT f.*, reg_name
FROM short_forecasts f
JOIN forecast_regions USING (reg_id, data_key)
WHERE horizon = 'short'
