-- Each issue's daily chance of rain against every station of its region.
-- uses: current_observations
SELECT (valid_day - tm_fc::DATE)::INT AS lead_days, rain_chance,
    count(*) AS case_count,
    count(*) FILTER (rn_day >= 0.1) AS wet_count,
    avg((rn_day >= 0.1)::INT) AS wet_share,
    avg((rain_chance / 100 - (rn_day >= 0.1)::INT) ** 2) AS brier_score
FROM (
    SELECT reg_id, tm_fc, tm_ef::DATE AS valid_day, max(rn_st) AS rain_chance
    FROM short_forecasts
    WHERE rn_st BETWEEN 0 AND 100
    GROUP BY ALL
)
JOIN weather_stations ON fct_id = reg_id
JOIN current_observations USING (stn_id)
WHERE tm_id = strftime(valid_day, '%Y%m%d') AND rn_day IS NOT NULL
GROUP BY ALL
