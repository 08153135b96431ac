-- History rows per month and warning type.
SELECT year(tm_ef)::INT AS year, month(tm_ef)::INT AS month,
    coalesce(['Winter', 'Spring', 'Summer'][month(tm_ef) % 12 // 3 + 1], 'Fall') AS season,
    wrn_id, count(*) AS total_warnings
FROM warning_history
GROUP BY ALL
