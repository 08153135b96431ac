-- Each region's observed days, within the span of the bulletins, against its heat warnings.
-- uses: dated_observations, warning_episodes, region_province_rules
WITH observed AS (
    SELECT fct_id, obs_date, bool_or(ta_max >= 33) AS hot
    FROM dated_observations
    JOIN weather_stations USING (stn_id)
    WHERE fct_id IS NOT NULL AND ta_max <> -99
        AND obs_date >= (SELECT min(tm_ef)::DATE FROM warning_history)
        AND obs_date <= (SELECT max(tm_ef)::DATE FROM warning_history)
    GROUP BY ALL
), cases AS (
    SELECT hot, date_trunc('month', obs_date)::DATE AS month,
        (
            SELECT arg_min(province, rule_no) FROM region_province_rules
            WHERE regexp_full_match(fct_id, pattern, 's')
        ) AS doname,
        EXISTS (
            SELECT * FROM warning_episodes
            WHERE reg_id = fct_id AND wrn_id = '폭염'
                AND obs_date BETWEEN started_at::DATE AND coalesce(ended_at::DATE, obs_date)
        ) AS in_force,
        EXISTS (
            SELECT * FROM warning_history
            WHERE reg_id = fct_id AND wrn_id = '폭염' AND obs_date - tm_ef::DATE BETWEEN 0 AND 7
        ) AS renewed
    FROM observed
)
SELECT doname, month,
    count(*) FILTER (hot AND in_force AND renewed) AS hits,
    count(*) FILTER (hot AND NOT in_force) AS misses,
    count(*) FILTER (in_force AND renewed AND NOT hot) AS false_alarms,
    hits / nullif(hits + misses, 0) AS detection_rate,
    false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio,
    count(*) FILTER (in_force AND NOT renewed) AS overdue_days
FROM cases
WHERE hot OR in_force
GROUP BY doname, month
