-- Sequences: every event is labelled with the first event that it can reach.
-- uses: earthquake_catalog_refresh
WITH RECURSIVE quakes AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY eq_time, lat, lon) AS id, eq_time, lat, lon,
        max(magnitude) AS magnitude
    FROM earthquake_catalog_refresh
    WHERE eq_time IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
    GROUP BY eq_time, lat, lon
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other_id
    FROM quakes a
    JOIN quakes b
        ON b.eq_time BETWEEN a.eq_time - INTERVAL 168 HOURS AND a.eq_time + INTERVAL 168 HOURS
    WHERE 2 * 6371 * asin(sqrt(least(1,
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
    ))) <= 20
), reached (origin, id) AS (
    SELECT id, id FROM quakes
    UNION
    SELECT origin, other_id FROM reached JOIN links USING (id)
)
SELECT min(eq_time) AS first_time, arg_min(lat, id) AS lat, arg_min(lon, id) AS lon,
    max(eq_time) AS last_time, count(*) AS event_count, max(magnitude) AS max_magnitude
FROM (SELECT id, min(origin) AS first_id FROM reached GROUP BY id)
JOIN quakes USING (id)
GROUP BY first_id
