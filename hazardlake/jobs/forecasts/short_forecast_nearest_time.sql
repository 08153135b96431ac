-- The mart's rows for its earliest valid time, and only then without the namesake town.
-- uses: short_forecast_mart
SELECT * FROM short_forecast_mart QUALIFY tm_ef = min(tm_ef) OVER () AND reg_id <> '11B20702'
