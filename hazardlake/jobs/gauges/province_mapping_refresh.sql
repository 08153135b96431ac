-- How each spelling of a province in rain gauge addresses resolves.
-- uses: rain_gauges, province_aliases, province_codes
WITH spellings AS (
    SELECT raw_sido, coalesce(region_name, raw_sido) AS sido, count(*) AS gauge_count
    FROM (SELECT split_part(addr, ' ', 1) AS raw_sido FROM rain_gauges WHERE addr IS NOT NULL)
    LEFT JOIN province_aliases USING (raw_sido)
    GROUP BY ALL
)
SELECT raw_sido, sido, code AS iso_code, gauge_count,
    (
        SELECT count(DISTINCT m.region_name) > 1
        FROM region_mappings m
        WHERE m.sheet = 'alias' AND m.raw_sido = s.raw_sido
    ) AS alias_conflict
FROM spellings s
LEFT JOIN province_codes ON sheet = 'iso' AND region_name = sido
