-- A spell begins on an extreme day whose eve was none, and lasts two days or more.
-- uses: dated_observations
WITH extreme AS (
    SELECT stn_id, obs_date, 'heat_wave' AS kind, ta_max AS degrees
    FROM dated_observations WHERE ta_max >= 33
    UNION ALL
    SELECT stn_id, obs_date, 'tropical_nights', ta_min
    FROM dated_observations WHERE ta_min >= 25
    UNION ALL
    SELECT stn_id, obs_date, 'cold_wave', ta_min
    FROM dated_observations WHERE ta_min <= -12 AND ta_min <> -99
), starts AS (
    SELECT stn_id, kind, obs_date AS start_date FROM extreme
    EXCEPT
    SELECT stn_id, kind, obs_date + 1 FROM extreme
)
SELECT e.stn_id, e.kind, start_date, max(obs_date) AS end_date, count(*) AS day_count,
    arg_max(degrees, abs(degrees)) AS peak
FROM extreme e
ASOF JOIN starts s ON s.stn_id = e.stn_id AND s.kind = e.kind AND obs_date >= start_date
GROUP BY ALL
HAVING count(*) >= 2
