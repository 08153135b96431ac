-- Stored and newly loaded bulletins per month and warning type.
-- uses: warning_history_load
SELECT year(tm_ef)::INT AS year, month(tm_ef)::INT AS month,
    coalesce(['Winter', 'Spring', 'Summer'][month(tm_ef) % 12 // 3 + 1], 'Fall') AS season,
    wrn_id, count(*) AS total_warnings
FROM (
    SELECT tm_ef, wrn_id FROM warning_history
    UNION ALL
    SELECT tm_ef, wrn_id FROM warning_history_load
)
GROUP BY ALL
