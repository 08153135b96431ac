-- Distinct dated bulletins per month and warning type.
SELECT year(tm_ef)::INT AS year, month(tm_ef)::INT AS month,
    ['Winter', 'Spring', 'Summer', 'Fall'][month(tm_ef) % 12 // 3 + 1] AS season,
    wrn_id, count(*) AS bulletin_count, count(*) FILTER (wrn_cmd = '발표') AS issued_count
FROM (SELECT DISTINCT * EXCLUDE (data_key) FROM warning_history WHERE tm_ef IS NOT NULL)
GROUP BY ALL
