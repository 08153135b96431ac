-- uses: forecast_pairs
SELECT reg_id, lead_days, count(*) AS pair_count,
    avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM forecast_pairs
GROUP BY ALL
