-- The great-circle distance between gauges less than a degree of latitude apart, by brute force.
WITH placed AS (
    SELECT obs_id, kind, radians(lat) AS phi, radians(lon) AS lam
    FROM gauges
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
)
SELECT a.obs_id, b.obs_id AS other_id, b.kind AS other_kind,
    2 * 6371 * asin(sqrt(least(1,
        sin((b.phi - a.phi) / 2) ^ 2 + cos(a.phi) * cos(b.phi) * sin((b.lam - a.lam) / 2) ^ 2
    ))) AS km
FROM placed a
JOIN placed b ON b.phi BETWEEN a.phi - radians(1) AND a.phi + radians(1)
