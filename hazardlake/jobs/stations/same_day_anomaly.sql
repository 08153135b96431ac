-- Each complete day joined to the same calendar day of its station's earlier years.
-- uses: current_observations
WITH days AS (
    SELECT *, try_strptime(regexp_extract(tm_id, '^\d{8}$'), '%Y%m%d')::DATE AS obs_date
    FROM current_observations
    WHERE -99 NOT IN (ta_avg, ta_min, ta_max) AND obs_date IS NOT NULL
)
SELECT d.stn_id, d.obs_date, d.ta_avg,
    count(h.tm_id) AS prior_years,
    round(avg(h.ta_avg)::DECIMAL(18, 10), 4)::DECIMAL(9, 4) AS usual_avg,
    (d.ta_avg - usual_avg)::DECIMAL(10, 4) AS anomaly,
    bool_and(d.ta_max > h.ta_max) AS record_high
FROM days d
LEFT JOIN days h ON h.stn_id = d.stn_id AND h.tm_id[5:] = d.tm_id[5:] AND h.tm_id < d.tm_id
GROUP BY d.stn_id, d.obs_date, d.ta_avg
