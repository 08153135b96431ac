-- Both providers' misses on the cases that both forecast on the same morning.
-- uses: forecast_pairs, provider_forecast_load
WITH cases AS (
    SELECT p.reg_id, stn_id, tm_fc, lead_days,
        round(abs(error), 4) AS agency_miss,
        round(abs(max(max_temp_c) - observed_max), 4) AS provider_miss
    FROM forecast_pairs p
    JOIN provider_forecast_load v
        ON v.reg_id = p.reg_id AND data_key::DATE = tm_fc::DATE
        AND forecast_date = strftime(valid_day, '%Y%m%d')
    WHERE tm_fc::TIME = '06:00' AND max_temp_c IS NOT NULL
    GROUP BY p.reg_id, stn_id, tm_fc, lead_days, error, observed_max
)
SELECT lead_days, count(*) AS case_count,
    avg(agency_miss) AS agency_mae,
    avg(provider_miss) AS provider_mae,
    count(*) FILTER (agency_miss < provider_miss) AS agency_wins,
    count(*) FILTER (provider_miss < agency_miss) AS provider_wins
FROM cases
GROUP BY ALL
