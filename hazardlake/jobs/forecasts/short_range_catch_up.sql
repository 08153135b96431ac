-- The accumulating mart, from landed responses in place of the stored tables.
-- uses: short_forecast_mart_merge
-- taking: named_landed_short_forecasts as named_short_forecasts
SELECT * FROM short_forecast_mart_merge
