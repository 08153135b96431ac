-- Mean rainfall per day, basin and province, where the province's raw spelling is well covered.
-- uses: current_readings, rain_gauges, province_aliases, province_codes
WITH sited AS (
    SELECT obs_id, rel_river, split_part(addr, ' ', 1) AS raw_sido,
        count(*) OVER (PARTITION BY rel_river, raw_sido) >= 3
            OR count(*) OVER (PARTITION BY rel_river) < 20 AS covered
    FROM rain_gauges
    WHERE rel_river IS NOT NULL AND addr IS NOT NULL
), named AS (
    SELECT obs_id, rel_river, coalesce(region_name, raw_sido) AS sido
    FROM sited
    LEFT JOIN province_aliases USING (raw_sido)
)
SELECT obs_date, rel_river, sido, avg(rainfall) AS avg_rainfall, code AS iso_code
FROM named
SEMI JOIN (SELECT rel_river, raw_sido AS sido FROM sited WHERE covered) USING (rel_river, sido)
JOIN current_readings USING (obs_id)
LEFT JOIN province_codes ON sheet = 'iso' AND region_name = sido
GROUP BY ALL
